"""Statistics on session duration (visit length) and actions per session (step length)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from footfall.functions.numbers import bucket_label, rounded_ratio, sum_if
from footfall.functions.times import epoch_to_date
from footfall.sources.tasks import Task, create_task_id_table

# Report buckets as (label, inclusive lower bound), in seconds for visits and actions for steps.
VISIT_BUCKETS = (
    ("1s_3s", 1),
    ("4s_6s", 4),
    ("7s_9s", 7),
    ("10s_30s", 10),
    ("30s_60s", 30),
    ("1m_3m", 60),
    ("3m_10m", 180),
    ("10m_30m", 600),
    ("30m", 1800),
)
STEP_BUCKETS = (
    ("1_3", 1),
    ("4_6", 4),
    ("7_9", 7),
    ("10_30", 10),
    ("30_60", 30),
    ("60", 60),
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _count_by_length_buckets(sessions: DataFrame, *group_cols: str) -> DataFrame:
    visit_bucket = coalesce(
        bucket_label(col("visit_length"), VISIT_BUCKETS), lit("none")
    )
    return sessions.groupBy(
        *group_cols,
        visit_bucket.alias("visit_bucket"),
        bucket_label(col("step_length"), STEP_BUCKETS).alias("step_bucket"),
    ).agg(count("*").alias("sessions"))


def compute_length_crosstab(sessions: DataFrame) -> DataFrame:
    """Count sessions per visit bucket and step bucket, with totals labelled `all`."""
    return (
        _count_by_length_buckets(sessions)
        .cube("visit_bucket", "step_bucket")
        .agg(F.sum("sessions").alias("session_count"))
        .fillna("all")
    )


def compute_length_distribution(
    sessions: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute the session count and the fraction of sessions in each bucket, per task.

    Zero-duration sessions fall in no visit bucket, so the visit ratios may sum to less than 1.
    """
    total = coalesce(F.sum("sessions"), lit(0))
    ratio_cols = [
        rounded_ratio(
            sum_if(col(f"{metric}_bucket") == label, "sessions"), total
        ).alias(f"{metric}_length_{label}_ratio")
        for metric, buckets in (("visit", VISIT_BUCKETS), ("step", STEP_BUCKETS))
        for label, _ in buckets
    ]
    return (
        create_task_id_table(sessions.sparkSession, tasks)
        .join(_count_by_length_buckets(sessions, "task_id"), "task_id", "left")
        .groupBy("task_id")
        .agg(total.alias("session_count"), *ratio_cols)
    )


def estimate_daily_length_quantiles(
    sessions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate visit and step length quantiles per start day, to within `rank_error` in rank."""
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        sessions.withColumn("start_day", epoch_to_date(col("start_second")))
        .unpivot("start_day", ["visit_length", "step_length"], "metric", "value")
        .groupBy("start_day", "metric")
        .agg(
            count("*").alias("session_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
