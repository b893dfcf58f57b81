"""Per-task session filtering by date, user profile, keywords and categories."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from footfall.operators.joins import join_lookup, join_salted
from footfall.sessions.summary import (
    DETAIL_COLUMNS,
    latest_user,
    session_actions,
    aggregate_session_spans,
    with_span_times,
)
from footfall.sources.tasks import (
    Task,
    build_task_condition,
    holds_zone,
    filter_by_task_dates,
    per_task,
    create_task_id_table,
)

FILTER_COLUMNS = (
    "pass_age",
    "pass_professional",
    "pass_city",
    "pass_sex",
    "pass_keywords",
    "pass_categories",
)

_TASK_SESSION_SCHEMA = (
    "task_id bigint, user_id bigint, start_second bigint, end_second bigint, step_length bigint, "
    "pass_keywords boolean, pass_categories boolean"
)


def matches_range(
    column: str, lower_bound: int | None, upper_bound: int | None
) -> Column:
    """Build an inclusive range predicate that is always true if either bound is None."""
    if lower_bound is None or upper_bound is None:
        return lit(True)
    return col(column).between(lower_bound, upper_bound)


def matches_any(column: str, allowed: Sequence[str | int] | None) -> Column:
    """Build an IN predicate that is always true if `allowed` is None. Ignores empty strings."""
    if allowed is None:
        return lit(True)
    return col(column).isin([value for value in allowed if value != ""])


def matches_exactly(column: str, allowed: Sequence[str] | None) -> Column:
    """Like `matches_any`, but treat `allowed` as a single comma-joined value."""
    return matches_any(column, None if allowed is None else [",".join(allowed)])


def evaluate_session_filters(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return every session in each task's date range with its user profile and filter results.

    `known_user` flags registered users; `FILTER_COLUMNS` lists the filter result columns.
    """
    sessions = _aggregate_task_sessions(actions, tasks)
    profiles = users.withColumn("known_user", lit(True))
    enriched_sessions = join_lookup(
        sessions,
        profiles,
        "user_id",
        "left",
        spread_by="session_id",
        sample_from=actions,
    )
    return with_span_times(enriched_sessions).withColumns(
        {
            "known_user": col("known_user").isNotNull(),
            "pass_age": build_task_condition(
                tasks, lambda t: matches_range("age", t.start_age, t.end_age)
            ),
            "pass_professional": build_task_condition(
                tasks, lambda t: matches_any("professional", t.professionals)
            ),
            "pass_city": build_task_condition(
                tasks, lambda t: matches_any("city", t.cities)
            ),
            "pass_sex": build_task_condition(
                tasks, lambda t: matches_any("sex", t.sexes)
            ),
            "pass_sex_equal": build_task_condition(
                tasks, lambda t: matches_exactly("sex", t.sexes)
            ),
        }
    )


def _aggregate_task_sessions(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Aggregate sessions over each task's date range, with keyword and category match flags.

    Each session is aggregated into one row for all tasks, and only then exploded per task.
    """
    match_flags = [
        bool_or(matches_any(column, allowed)).alias(f"{column}_{task.task_id}")
        for task in tasks
        for column, allowed in (
            ("search_keyword", task.keywords),
            ("click_category_id", task.category_ids),
        )
        if allowed is not None
    ]

    def build_task_struct(task: Task) -> Column:
        in_task_range = holds_zone(tasks, task)

        def mask_out_of_range(column: str) -> Column:
            return when(in_task_range, col(column))

        def has_match(column: str, allowed: Sequence[str | int] | None) -> Column:
            if allowed is None:
                return lit(True)
            return coalesce(
                bool_or(mask_out_of_range(f"{column}_{task.task_id}")), lit(False)
            )

        return struct(
            lit(task.task_id),
            latest_user("end_second", in_task_range),
            F.min(mask_out_of_range("start_second")),
            F.max(mask_out_of_range("end_second")),
            F.sum(mask_out_of_range("step_length")),
            has_match("search_keyword", task.keywords),
            has_match("click_category_id", task.category_ids),
        )

    actions_in_range = filter_by_task_dates(session_actions(actions), tasks)
    task_structs = array(*map(build_task_struct, tasks)).cast(
        f"array<struct<{_TASK_SESSION_SCHEMA}>>"
    )
    return (
        aggregate_session_spans(
            actions_in_range, *match_flags, scope=("date_zone", "user_id")
        )
        .groupBy("session_id")
        .agg(task_structs.alias("seen"))
        .select("session_id", inline("seen"))
        .filter(col("step_length").isNotNull())
    )


def _passes_all_filters() -> Column:
    return reduce(and_, map(col, FILTER_COLUMNS))


def select_sessions(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return one row per task and registered-user session that passes all of the task's filters."""
    return evaluate_session_filters(actions, users, tasks).filter(
        col("known_user") & _passes_all_filters()
    )


def count_sessions_passing_filters(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count the registered-user sessions that pass each filter independently, per task."""
    is_known_user = col("known_user")
    counts = (
        evaluate_session_filters(actions, users, tasks)
        .withColumn("pass_all", _passes_all_filters())
        .groupBy("task_id")
        .agg(
            count("*").alias("session_count"),
            count_if(is_known_user).alias("known_user"),
            *[
                count_if(is_known_user & col(filter_column)).alias(filter_column)
                for filter_column in (*FILTER_COLUMNS, "pass_all", "pass_sex_equal")
            ],
        )
    )
    return (
        create_task_id_table(actions.sparkSession, tasks)
        .join(counts, "task_id", "left")
        .fillna(0)
    )


def get_selected_session_actions(
    actions: DataFrame, selected: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return the raw actions of each task's `selected` sessions within the task's date range.

    Each action is joined once, and only then exploded per task.
    """
    actions_in_range = filter_by_task_dates(session_actions(actions), tasks).select(
        "date_zone", *DETAIL_COLUMNS
    )
    task_ids_by_session = selected.groupBy("session_id").agg(
        collect_list("task_id").alias("choosers")
    )
    task_actions = per_task(
        join_salted(
            actions_in_range, task_ids_by_session, ["session_id"], sample_from=actions
        ),
        tasks,
    )
    return task_actions.filter("array_contains(choosers, task_id)").select(
        "task_id", *DETAIL_COLUMNS
    )
