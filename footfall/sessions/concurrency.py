"""Concurrent session metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
)

from footfall.functions.times import HOUR, MINUTE, floor_to_multiple
from footfall.operators.timeline import (
    aggregate_activity_spans,
    merge_spans,
    assign_visit_numbers,
)

ONLINE_SECONDS = 30 * MINUTE


def compute_hourly_concurrency(
    timed_actions: DataFrame, online_seconds: int = ONLINE_SECONDS
) -> DataFrame:
    """Compute hourly online sessions, peak concurrency, earliest peak time and seconds online.

    A session is online for `online_seconds` after each of its actions. Its online intervals are
    split at hour boundaries and converted to +1/-1 events. Events are summed per second before the
    shuffle, so each hour's running sum covers at most 3,601 rows regardless of traffic volume.
    """
    spans = aggregate_activity_spans(
        timed_actions, ["session_id"], "action_second", online_seconds
    )
    numbered_spans = assign_visit_numbers(spans, ["session_id"], online_seconds)
    start = col("start_second")
    end = col("end_second") + online_seconds
    hour = col("hour")
    last_hour = floor_to_multiple(end - 1, HOUR)
    prev_visit_last_hour = lag(last_hour).over(
        Window.partitionBy("session_id").orderBy("visit_no")
    )
    is_first_in_hour = (~hour.eqNullSafe(col("counted_hour"))).cast("int")
    start_event = greatest(start, hour), lit(1), is_first_in_hour
    end_event = least(end, hour + HOUR), lit(-1), lit(0)
    return (
        merge_spans(numbered_spans, "session_id", "visit_no")
        .withColumn("counted_hour", prev_visit_last_hour)
        .withColumn(
            "hour",
            explode(sequence(floor_to_multiple(start, HOUR), last_hour, lit(HOUR))),
        )
        .select(
            hour,
            stack(lit(2), *start_event, *end_event).alias("second", "step", "sessions"),
        )
        .groupBy(hour, "second")
        .agg(F.sum("step").alias("step"), F.sum("sessions").alias("sessions"))
        .withColumn(
            "online", F.sum("step").over(Window.partitionBy(hour).orderBy("second"))
        )
        .groupBy(hour)
        .agg(
            timestamp_seconds(hour).alias("hour_start"),
            F.sum("sessions").alias("session_count"),
            F.max("online").alias("peak_sessions"),
            timestamp_seconds(min_by("second", struct(-col("online"), "second"))).alias(
                "peak_time"
            ),
            F.sum(col("step") * (hour - col("second"))).alias("online_seconds"),
        )
        .drop("hour")
    )
