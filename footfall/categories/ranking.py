"""Rank the top categories and their most active sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    unix_date,
)

from footfall.functions.numbers import age_band
from footfall.functions.times import epoch_to_date
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import get_top_n_per_group
from footfall.sessions.summary import session_actions
from footfall.sources.actions import (
    STAGE_COUNT_COLUMNS,
    count_funnel_stages,
    get_timed_actions,
)
from footfall.sources.tasks import Task, filter_by_task_dates, per_task

TOP_N_CATEGORIES = 10
TOP_N_SESSIONS = 10


def get_top_categories(
    counts: DataFrame, *group_by: str, top_n: int = TOP_N_CATEGORIES
) -> DataFrame:
    """Return the top categories per group by clicks, then orders, then payments, then lowest id.

    `counts` may contain multiple rows per category; they are summed before ranking.
    """
    totals = counts.groupBy(*group_by, "category_id").agg(
        *[F.sum(c).alias(c) for c in STAGE_COUNT_COLUMNS]
    )
    order_by = [*map(desc, STAGE_COUNT_COLUMNS), "category_id"]
    ranked = get_top_n_per_group(totals, group_by, order_by, top_n, "category_rank")
    return ranked.select(
        *group_by, "category_id", "category_rank", *STAGE_COUNT_COLUMNS
    )


def get_top_sessions_per_category(
    clicks: DataFrame,
    top_categories: DataFrame,
    *group_by: str,
    top_n: int = TOP_N_SESSIONS
) -> DataFrame:
    """Return the top sessions by clicks for each of `top_categories`; ties go to the lower id.

    `clicks` contains `category_id`, `session_id` and `click_count`, and need not be pre-aggregated.
    """
    keys = [*group_by, "category_id"]
    session_counts = (
        clicks.filter(col("click_count") > 0)
        .join(broadcast(top_categories.select(*keys, "category_rank")), keys)
        .groupBy(*keys, "category_rank", "session_id")
        .agg(F.sum("click_count").alias("click_count"))
    )
    order_by = [desc("click_count"), "session_id"]
    ranked = get_top_n_per_group(session_counts, keys, order_by, top_n, "session_rank")
    return ranked.select(
        *keys, "session_id", "category_rank", "session_rank", "click_count"
    )


def get_overall_top_sessions(actions: DataFrame) -> DataFrame:
    """Return the most active sessions in the top categories, ranked across all sessions."""
    clicks = actions.select(
        col("click_category_id").alias("category_id"),
        "session_id",
        lit(1).alias("click_count"),
    )
    return get_top_sessions_per_category(
        clicks, get_top_categories(count_funnel_stages(actions, "category"))
    )


def count_category_actions_per_task(
    actions: DataFrame, selected_sessions: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count category actions in each task's `selected_sessions`, within the task's date range.

    Actions are pre-aggregated so that even a very large session adds few rows to the join, and are
    replicated per task only after the join. Timestamp validation is expensive, so that filter runs
    last.
    """
    category_actions = actions.filter(
        isnotnull("click_category_id")
        | isnotnull("order_category_ids")
        | isnotnull("pay_category_ids")
    )
    actions_in_range = session_actions(filter_by_task_dates(category_actions, tasks))
    counts = count_funnel_stages(
        actions_in_range, "category", "date_zone", "session_id"
    )
    session_tasks = selected_sessions.groupBy("session_id").agg(
        collect_list("task_id").alias("choosers")
    )
    task_counts = per_task(counts.join(session_tasks, "session_id"), tasks)
    return task_counts.filter("array_contains(choosers, task_id)").drop(
        "date_zone", "choosers"
    )


def get_top_categories_per_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the top categories among registered users, per sex and ten-year age band."""
    segments = users.select("user_id", "sex", age_band(col("age")).alias("age_band"))
    counts = count_funnel_stages(
        join_lookup(actions, segments, "user_id"), "category", "sex", "age_band"
    )
    return get_top_categories(counts, "sex", "age_band")


def compute_daily_rank_changes(
    actions: DataFrame, top_n: int = TOP_N_CATEGORIES
) -> DataFrame:
    """Return each day's most clicked categories with their previous-day rank and click count."""
    rank_window = Window.partitionBy("click_day").orderBy(
        desc("click_count"), "category_id"
    )
    previous_day = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("click_day"))
        .rangeBetween(-1, -1)
    )
    return (
        get_timed_actions(actions, "click_category_id")
        .groupBy(
            epoch_to_date(col("action_second")).alias("click_day"),
            col("click_category_id").alias("category_id"),
        )
        .agg(count("*").alias("click_count"))
        .withColumn("category_rank", row_number().over(rank_window))
        .select(
            "click_day",
            "category_id",
            "category_rank",
            "click_count",
            F.max("category_rank").over(previous_day).alias("previous_rank"),
            coalesce(F.max("click_count").over(previous_day), lit(0)).alias(
                "previous_count"
            ),
        )
        .filter(col("category_rank") <= top_n)
    )
