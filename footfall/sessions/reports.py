"""Session reports over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize, resolve_output_folder
from footfall.sessions import concurrency, lengths, sampling, searches, selection
from footfall.sessions.store import SessionStore
from footfall.sessions.summary import (
    session_actions,
    get_session_details,
    aggregate_session_spans,
    summarize_sessions,
)
from footfall.sinks.partitions import publish_table, write_task_rows
from footfall.sources.loads import enumerate_loads, split_into_loads
from footfall.sources.tables import Source, Warehouse
from footfall.sources.tasks import get_valid_tasks

LOAD_BOUNDARIES = ("2024-03-02", "2024-03-07")


def _read_session_actions(spark: SparkSession, data_dir: Source) -> DataFrame:
    return session_actions(Warehouse(spark, data_dir).actions)


def session_aggregate(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return one row per session with its user, times, lengths, keywords and clicked categories."""
    return summarize_sessions(_read_session_actions(spark, data_dir))


def session_filter(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the sessions matching each session task's filters, joined with user profiles."""
    warehouse = Warehouse(spark, data_dir)
    selected = selection.select_sessions(
        warehouse.actions, warehouse.users, get_valid_tasks(warehouse.tasks, "session")
    )
    return selected.select(
        "task_id",
        "session_id",
        *warehouse.users.columns,
        "start_time",
        "visit_length",
        "step_length",
    )


def selected_session_actions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the actions underlying each session task's metrics, for drill-down analysis."""
    warehouse = Warehouse(spark, data_dir)
    tasks = get_valid_tasks(warehouse.tasks, "session")
    selected = selection.select_sessions(warehouse.actions, warehouse.users, tasks)
    return selection.get_selected_session_actions(warehouse.actions, selected, tasks)


def session_filter_attrition(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the sessions passing each filter per task, to help diagnose a small or empty report."""
    warehouse = Warehouse(spark, data_dir)
    return selection.count_sessions_passing_filters(
        warehouse.actions, warehouse.users, get_valid_tasks(warehouse.tasks, "session")
    )


def session_aggr_stat(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the share of sessions in each length bucket for every session task."""
    warehouse = Warehouse(spark, data_dir)
    tasks = get_valid_tasks(warehouse.tasks, "session")
    selected = selection.select_sessions(warehouse.actions, warehouse.users, tasks)
    path = f"{resolve_output_folder(spark, output_dir, 'sessions')}/session_aggr_stat"
    return write_task_rows(
        lengths.compute_length_distribution(selected, tasks),
        path,
        [t.task_id for t in tasks],
    )


def session_bucket_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count all sessions by visit-length and step-length bucket, with totals."""
    return lengths.compute_length_crosstab(
        aggregate_session_spans(_read_session_actions(spark, data_dir))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of visit length and step length."""
    return lengths.estimate_daily_length_quantiles(
        aggregate_session_spans(_read_session_actions(spark, data_dir))
    )


def sessions_per_hour(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the session count and sampling quota for each start hour."""
    return sampling.allocate_hourly_quotas(
        aggregate_session_spans(_read_session_actions(spark, data_dir))
    ).select(
        "date_hour",
        col("hour_sessions").alias("session_count"),
        "day_sessions",
        "day_quota",
        "hour_quota",
    )


def session_concurrency(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the number of concurrent sessions in each hour and the time of the peak."""
    return concurrency.compute_hourly_concurrency(
        _read_session_actions(spark, data_dir)
    )


def session_random_extract(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample up to 100 sessions, stratified by day and hour, and write them with their actions."""
    output_path = resolve_output_folder(spark, output_dir, "sessions")
    timed_actions = _read_session_actions(spark, data_dir)
    sampled = materialize(
        sampling.sample_within_budget(_get_session_starts(timed_actions), seed=seed)
    )
    details = publish_table(
        get_session_details(timed_actions, sampled), f"{output_path}/session_detail"
    )
    summaries = sampling.summarize_sampled_sessions(sampled, details)
    return publish_table(summaries, f"{output_path}/session_random_extract")


def session_stratified_sample(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample 10% of each hour's sessions and export all their actions with sampling weights."""
    timed_actions = _read_session_actions(spark, data_dir)
    sampled = materialize(
        sampling.sample_proportionally(_get_session_starts(timed_actions), seed=seed)
    )
    weighted_actions = join_lookup(
        timed_actions, sampled.select("session_id", "weight"), "session_id"
    )
    exported_actions = publish_table(
        weighted_actions.select(*timed_actions.columns, "weight").drop("action_second"),
        f"{resolve_output_folder(spark, output_dir, 'sessions')}/sampled_actions",
    )
    action_counts = exported_actions.groupBy("session_id").agg(
        count("*").alias("detail_rows")
    )
    return sampled.join(action_counts, "session_id").select(
        *sampled.columns, "detail_rows"
    )


def _get_session_starts(timed_actions: DataFrame) -> DataFrame:
    return materialize(
        aggregate_session_spans(timed_actions).select("session_id", "start_second")
    )


def session_incremental_merge(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Build a session table incrementally, splitting the log into loads at `boundaries` dates."""
    path = f"{resolve_output_folder(spark, output_dir, 'sessions')}/sessions"
    store = SessionStore(spark, path)
    loads = split_into_loads(
        Warehouse(spark, data_dir).actions, col("action_date"), boundaries
    )
    for load_id, actions in enumerate_loads(loads, path):
        store.merge(load_id, actions)
    return store.sessions()


def daily_purchase_funnel(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the sessions reaching each funnel stage (search, click, order, pay) per day."""
    return searches.compute_purchase_funnel(_read_session_actions(spark, data_dir))


def keyword_click_attribution(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the searches and attributed product clicks for each keyword."""
    return searches.attribute_clicks_to_keywords(_read_session_actions(spark, data_dir))


def approx_heavy_keywords(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the most frequent search keywords with approximate counts."""
    return searches.find_frequent_keywords(Warehouse(spark, data_dir).actions)
