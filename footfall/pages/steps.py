"""Sessions as page views ordered by time, with ties within a second broken by page id."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, when

from footfall.operators.timeline import Scopes, with_lagged_values
from footfall.sessions.summary import is_hot_session, session_actions
from footfall.sources.tasks import Task, filter_by_task_dates, per_task

VIEW_ORDER = ("action_second", "page_id", "copy")


def filter_page_views(actions: DataFrame) -> DataFrame:
    """Return the actions that have a session id, a page id and a valid timestamp."""
    return session_actions(actions, "page_id")


def page_steps(views: DataFrame, *scope_cols: str) -> DataFrame:
    """Aggregate views into one step per session, second and page, with the count in `views`.

    This pre-aggregation limits bot sessions to a few rows per second before any sorting.
    """
    return views.groupBy(*scope_cols, "session_id", "action_second", "page_id").agg(
        count("*").alias("views")
    )


def get_task_steps(views: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return the steps in each task's date range, keyed by `task_id`."""
    return per_task(page_steps(filter_by_task_dates(views, tasks), "date_zone"), tasks)


def explode_steps(steps: DataFrame, max_copies: int) -> DataFrame:
    """Explode each step into one row per view, up to `max_copies` rows.

    The last row carries the remaining count, so the `views` total is preserved. The remaining
    views are indistinguishable to any operation over `max_copies` consecutive views.
    """
    copy_no = col("copy")
    view_count = col("views")
    exploded = steps.withColumn(
        "copy",
        explode(sequence(lit(1), least(view_count, lit(max_copies)).cast("int"))),
    )
    return exploded.withColumn(
        "views", when(copy_no == max_copies, view_count - max_copies + 1).otherwise(1)
    )


def with_previous_pages(
    steps: DataFrame, *scope_cols: str, depth: int = 1, keep: Sequence[str] = ()
) -> DataFrame:
    """Return views with their `depth` previous pages, most recent first, weighted by `views`."""
    keys = ["session_id", *scope_cols]
    keep_cols = [*scope_cols, *keep]
    return with_lagged_values(
        explode_steps(steps, depth + 1),
        keys,
        VIEW_ORDER,
        "page_id",
        "views",
        depth,
        keep_cols,
    )


def get_task_page_history(
    actions: DataFrame,
    tasks: Sequence[Task],
    depth: int = 1,
    keep: Sequence[str] = (),
    wanted: Column | bool = True,
) -> DataFrame:
    """Return views with their previous pages in each task's date range, filtered by `wanted`.

    This is the per-task equivalent of `with_previous_pages`. All tasks share one sort.
    """
    steps = page_steps(
        filter_by_task_dates(filter_page_views(actions), tasks), "date_zone"
    )
    return with_lagged_values(
        explode_steps(steps, depth + 1),
        ["session_id"],
        VIEW_ORDER,
        "page_id",
        "views",
        depth,
        keep,
        busy=is_hot_session(filter_by_task_dates(actions, tasks)),
        scopes=Scopes("task_id", "date_zone", partial(per_task, tasks=tasks)),
        wanted=wanted,
    )
