"""Detect click abuse and exclude abusive users' clicks from ad statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    stack,
    struct,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from footfall.ads.counts import (
    STAT_KEY,
    USER_KEY,
    aggregate_carryover,
    click_minute,
    count_daily_clicks,
    count_user_daily_clicks,
    with_click_date,
)
from footfall.functions.numbers import sum_if
from footfall.functions.times import HOUR, MINUTE, floor_to_multiple
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import add_row_numbers
from footfall.runtime import materialize

DAILY_CLICK_LIMIT = 100
CANDIDATE_CLICK_LIMITS = (3, 10, 20, 50, 100, 200)


def add_running_click_totals(
    clicks: DataFrame, carryover: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return each click with the running total for its day, user and ad, in arrival order."""
    keys = ["user_id", "ad_id", "click_day"]
    order_by = ["arrival_time", "message_id"]
    numbered = with_click_date(
        add_row_numbers(clicks.select(*keys, *order_by), keys, order_by, "n")
    )
    carryover_totals = materialize(aggregate_carryover(carryover))
    running_count = col("carried_count") + col("n")
    return (
        join_lookup(numbered, carryover_totals, USER_KEY, "left", costly_facts=True)
        .fillna(0, ["carried_count"])
        .select(
            "message_id",
            *USER_KEY,
            "carried_count",
            running_count.alias("running_count"),
            (running_count >= limit).alias("at_limit"),
        )
    )


def find_users_reaching_limit(
    clicks: DataFrame, carryover: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the distinct users whose daily clicks on any one ad, plus carryover, reach `limit`."""
    return (
        count_user_daily_clicks(clicks)
        .join(aggregate_carryover(carryover), list(USER_KEY), "left")
        .filter(col("click_count") + coalesce("carried_count", lit(0)) >= limit)
        .select("user_id")
        .distinct()
    )


def restate_daily_stats(
    clicks: DataFrame,
    blacklist: DataFrame,
    carryover: DataFrame,
    limit: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Recompute daily statistics excluding all abusive users' clicks, even before detection."""
    abusive_users = (
        find_users_reaching_limit(clicks, carryover, limit)
        .union(blacklist.select("user_id"))
        .distinct()
    )
    abuse_flags = materialize(abusive_users.withColumn("is_abusive", lit(True)))
    removed_count = F.count("is_abusive").alias("removed_clicks")
    flagged = join_lookup(
        clicks, abuse_flags, "user_id", "left", spread_by="message_id"
    )
    return count_daily_clicks(
        flagged, "province", "city", "ad_id", extra=(removed_count,)
    ).select(
        *STAT_KEY,
        col("click_count").alias("raw_clicks"),
        "removed_clicks",
        (col("click_count") - col("removed_clicks")).alias("click_count"),
    )


def evaluate_click_limits(
    clicks: DataFrame,
    blacklist: DataFrame,
    limits: Sequence[int] = CANDIDATE_CLICK_LIMITS,
) -> DataFrame:
    """For each candidate limit, count flagged users, their clicks and those already blacklisted."""
    blacklist_flags = blacklist.groupBy("user_id").agg(lit(True).alias("is_listed"))
    user_stats = (
        count_user_daily_clicks(clicks)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
        .join(blacklist_flags, "user_id", "left")
    )
    limit_metrics = [
        struct(
            lit(limit).alias("threshold"),
            count_if(col("peak") >= limit).alias("caught_users"),
            count_if((col("peak") >= limit) & col("is_listed")).alias("already_listed"),
            sum_if(col("peak") >= limit, "clicks").alias("caught_clicks"),
        )
        for limit in limits
    ]
    return user_stats.agg(array(*limit_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def detect_click_bursts(
    clicks: DataFrame, min_clicks: int = 10, window_millis: int = 60_000
) -> DataFrame:
    """Return the peak burst of each user and ad with at least `min_clicks` in `window_millis`.

    Uses a sweep line: each click emits +1 at its timestamp and -1 when its window ends, so a
    running sum gives every sliding-window count in linear time. The sum is partitioned by time
    bucket; a click whose window crosses into the next bucket emits another +1 at that boundary.
    """
    bucket_millis = 15 * window_millis
    start = col("click_millis")
    end = start + window_millis
    end_bucket = floor_to_multiple(end, bucket_millis)
    deltas = stack(
        lit(3),
        start,
        lit(1),
        end,
        lit(-1),
        when(end_bucket > start, end_bucket),
        lit(1),
    )
    event_time = col("moment")
    running_window = (
        Window.partitionBy(
            "user_id", "ad_id", floor_to_multiple(event_time, bucket_millis)
        )
        .orderBy(event_time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peak = F.max(struct("level", (-event_time).alias("earliness")))
    return (
        clicks.select("user_id", "ad_id", start, deltas.alias("moment", "change"))
        .filter(event_time.isNotNull())
        .groupBy("user_id", "ad_id", event_time)
        .agg(
            F.sum("change").alias("change"),
            count_if(event_time == start).alias("clicks"),
        )
        .withColumn("level", F.sum("change").over(running_window))
        .filter(col("clicks") > 0)
        .groupBy("user_id", "ad_id")
        .agg(
            peak["level"].alias("peak_clicks"),
            timestamp_millis(-peak["earliness"]).alias("peak_time"),
            F.sum("clicks").alias("click_count"),
        )
        .filter(col("peak_clicks") >= min_clicks)
    )


def detect_click_spikes(
    clicks: DataFrame, min_clicks: int = 5, factor: int = 5
) -> DataFrame:
    """Find minutes where an ad's clicks reach `factor` times its prior hour's per-minute mean."""
    previous_hour = (
        Window.partitionBy("ad_id").orderBy("minute").rangeBetween(-HOUR, -1)
    )
    count = col("click_count")
    previous_hour_count = col("previous_hour_clicks")
    return (
        clicks.groupBy("ad_id", click_minute())
        .agg(F.count("*").alias("click_count"))
        .select(
            "ad_id",
            timestamp_seconds("minute").alias("minute_start"),
            count,
            coalesce(F.sum(count).over(previous_hour), lit(0)).alias(
                "previous_hour_clicks"
            ),
        )
        .filter(
            (count >= min_clicks)
            & (count * (HOUR // MINUTE) >= previous_hour_count * factor)
        )
    )
