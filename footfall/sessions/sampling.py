"""Random session sampling, stratified by start hour.

Sessions are ranked by a hash of the seed and the session id. Sampling is therefore independent of
input order and partitioning, and a retried task selects the same sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    least,
    lit,
    md5,
)

from footfall.functions.numbers import integer_divide
from footfall.functions.times import DAY, HOUR, date_hour, floor_to_multiple
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import add_row_numbers, get_top_n_per_group
from footfall.runtime import materialize
from footfall.sessions.summary import (
    session_actions,
    get_session_details,
    summarize_sessions,
)

SAMPLE_BUDGET = 100


def _sampling_hash(seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), "session_id"))


def _select_session_hours(sessions: DataFrame, *scope: str) -> DataFrame:
    hour = floor_to_multiple(col("start_second"), HOUR)
    return sessions.select(*scope, "session_id", hour.alias("hour"))


def _count_sessions_by_hour(session_hours: DataFrame, *scope: str) -> DataFrame:
    return materialize(
        session_hours.groupBy(*scope, "hour").agg(count("*").alias("hour_sessions"))
    )


def allocate_hourly_quotas(
    sessions: DataFrame, *scope: str, budget: int = SAMPLE_BUDGET
) -> DataFrame:
    """Allocate `budget` evenly across days, then across hours in proportion to session count.

    Quotas are rounded down, so their total never exceeds the budget.
    """
    hourly_counts = _count_sessions_by_hour(
        _select_session_hours(sessions, *scope), *scope
    )
    hourly_counts = hourly_counts.withColumn("day", floor_to_multiple(col("hour"), DAY))
    num_days = hourly_counts.groupBy(*scope).agg(count_distinct("day").alias("days"))
    hourly_counts = (
        hourly_counts.join(num_days, list(scope))
        if scope
        else hourly_counts.withColumn("days", num_days.scalar())
    )

    proportional_quota = integer_divide(
        col("day_quota") * col("hour_sessions"), col("day_sessions")
    )
    return hourly_counts.withColumns(
        {
            "date_hour": date_hour(col("hour")),
            "day_sessions": F.sum("hour_sessions").over(
                Window.partitionBy(*scope, "day")
            ),
            "day_quota": integer_divide(lit(budget), col("days")),
        }
    ).withColumn("hour_quota", least(proportional_quota, "hour_sessions"))


def sample_within_budget(
    sessions: DataFrame, *scope: str, budget: int = SAMPLE_BUDGET, seed: int = 0
) -> DataFrame:
    """Sample each hour's quota of sessions, numbered by `draw_no`. Scans `sessions` twice."""
    keys = [*scope, "hour"]
    quotas = allocate_hourly_quotas(sessions, *scope, budget=budget).filter(
        col("hour_quota") > 0
    )
    # Safe to broadcast: at most `budget` hours per scope have a nonzero quota.
    candidates = _select_session_hours(sessions, *scope).join(broadcast(quotas), keys)
    return (
        get_top_n_per_group(
            candidates, keys, [_sampling_hash(seed), "session_id"], budget, "draw_no"
        )
        .filter(col("draw_no") <= col("hour_quota"))
        .select(*scope, "date_hour", "draw_no", "hour_sessions", "session_id")
    )


def summarize_sampled_sessions(
    sampled: DataFrame, details: DataFrame, *scope: str
) -> DataFrame:
    """Summarize the sessions from `sample_within_budget` using their exported `details`."""
    sampled_details = get_session_details(details, sampled, *scope)
    summaries = summarize_sessions(session_actions(sampled_details), *scope)
    return sampled.join(summaries, [*scope, "session_id"]).select(
        *sampled.columns,
        "start_time",
        "search_keywords",
        "click_category_ids",
        col("step_length").alias("detail_rows"),
    )


def sample_proportionally(
    sessions: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample `1 / downsample_factor` of each hour's sessions, rounded up.

    The `weight` column sums to the total session count. Scans `sessions` multiple times.
    """
    session_hours = _select_session_hours(sessions)
    sample_size = integer_divide(
        col("hour_sessions") + (downsample_factor - 1), lit(downsample_factor)
    )
    candidates = join_lookup(
        session_hours, _count_sessions_by_hour(session_hours), "hour"
    ).withColumn("lot", _sampling_hash(seed))
    return (
        add_row_numbers(candidates, ["hour"], ["lot", "session_id"], "draw_no")
        .filter(col("draw_no") <= sample_size)
        .select(
            date_hour(col("hour")).alias("date_hour"),
            "draw_no",
            "hour_sessions",
            (col("hour_sessions") / sample_size).alias("weight"),
            "session_id",
        )
    )
