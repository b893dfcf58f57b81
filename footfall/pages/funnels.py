"""Funnel analysis of each task's page flow, starting from its first page."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from footfall.functions.times import MINUTE
from footfall.pages.conversion import build_task_flow_steps
from footfall.pages.steps import (
    VIEW_ORDER,
    filter_page_views,
    get_task_steps,
    get_task_page_history,
    explode_steps,
)
from footfall.sources.tasks import Task, build_task_condition, holds_zone

FUNNEL_WINDOW_SECONDS = 30 * MINUTE


def compute_strict_funnel(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Count the runs and sessions that reach each step through consecutive views, per task."""
    max_length = _get_max_flow_length(tasks)

    def matches_flow(task: Task) -> Column:
        prefix_matches = [
            _matches_flow_prefix(n, task) for n in range(1, len(task.page_flow) + 1)
        ]
        return holds_zone(tasks, task) & reduce(or_, prefix_matches, lit(False))

    matches_any_flow = reduce(or_, map(matches_flow, tasks), lit(False))
    history = get_task_page_history(
        actions,
        tasks,
        depth=max_length - 1,
        keep=["session_id"],
        wanted=matches_any_flow,
    )
    completed_steps = [
        when(build_task_condition(tasks, partial(_matches_flow_prefix, n)), n)
        for n in range(1, max_length + 1)
    ]
    counts = (
        history.select(
            "task_id",
            "session_id",
            "views",
            explode(array(*completed_steps)).alias("step_no"),
        )
        .filter(col("step_no").isNotNull())
        .groupBy("task_id", "step_no")
        .agg(
            F.sum("views").alias("run_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    return _fill_missing_steps(counts, tasks)


def _matches_flow_prefix(step_no: int, task: Task) -> Column:
    """Check whether the consecutive views ending at this row are the flow's first `step_no` pages."""
    if step_no > len(task.page_flow):
        return lit(False)
    page_cols = ["page_id", *[f"previous_{n}" for n in range(1, step_no)]]
    expected_pages = reversed(task.page_flow[:step_no])
    return reduce(
        and_, [col(column) == page for column, page in zip(page_cols, expected_pages)]
    )


def compute_timed_funnel(
    actions: DataFrame,
    tasks: Sequence[Task],
    window_seconds: int = FUNNEL_WINDOW_SECONDS,
) -> DataFrame:
    """Count the sessions that reach each step within `window_seconds`, per task.

    Other pages may be viewed between steps. Each view tracks the latest funnel start from which it
    completes a step. No attempt exceeds `window_seconds`, so each session is processed in time
    buckets that overlap by that duration.
    """
    max_length = _get_max_flow_length(tasks)
    event_time = col("action_second")
    flow_pages = sorted({page for task in tasks for page in task.page_flow})
    steps = get_task_steps(
        filter_page_views(actions).filter(col("page_id").isin(flow_pages)), tasks
    )
    steps = steps.filter(
        build_task_condition(tasks, lambda task: col("page_id").isin(*task.page_flow))
    )

    bucket_seconds = 4 * max(window_seconds, MINUTE)
    buckets = sequence(
        floor(event_time / bucket_seconds),
        floor((event_time + window_seconds) / bucket_seconds),
    )
    preceding_window = (
        Window.partitionBy("session_id", "task_id", "slab")
        .orderBy(*VIEW_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    views = explode_steps(steps, max_length).withColumn("slab", explode(buckets))
    for n in range(1, max_length + 1):
        start_time = (
            event_time if n == 1 else F.max(f"start_{n - 1}").over(preceding_window)
        )
        completes_step = build_task_condition(tasks, partial(_is_on_step, n)) & (
            event_time - start_time <= window_seconds
        )
        views = views.withColumn(f"start_{n}", when(completes_step, start_time))

    completed_steps_desc = [
        when(col(f"start_{n}").isNotNull(), n) for n in range(max_length, 0, -1)
    ]
    counts = (
        views.withColumn("reached", coalesce(*completed_steps_desc))
        .filter(col("reached").isNotNull())
        .groupBy("task_id", "session_id")
        .agg(F.max("reached").alias("reached"))
        .select("task_id", explode(sequence(lit(1), "reached")).alias("step_no"))
        .groupBy("task_id", "step_no")
        .agg(count("*").alias("session_count"))
    )
    return _fill_missing_steps(counts, tasks)


def _is_on_step(step_no: int, task: Task) -> Column:
    return col("page_id").isin(list(task.page_flow[step_no - 1 : step_no]))


def _get_max_flow_length(tasks: Sequence[Task]) -> int:
    return max((len(task.page_flow) for task in tasks), default=2)


def _fill_missing_steps(counts: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Add each step's page to `counts` and fill in zeros for steps that no session reached."""
    all_steps = build_task_flow_steps(counts.sparkSession, tasks).select(
        "task_id", (col("step_no") + 1).alias("step_no"), "page_id"
    )
    return all_steps.join(counts, ["task_id", "step_no"], "left").fillna(0)
