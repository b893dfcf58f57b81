"""Estimate distinct users per category from daily sketches that can be merged over any period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from footfall.functions.numbers import SKETCH_BITS
from footfall.functions.times import epoch_to_date, is_partition_date
from footfall.sources.actions import get_timed_actions


def build_daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Count clicks and build a bounded-size HyperLogLog sketch of users per category and day.

    Clicks logged on a different day get a separate row under that `logged_day`, so late-arriving
    data adds to a day instead of overwriting it.
    """
    click_day = epoch_to_date(col("action_second"))
    log_date = col("action_date")
    logged_day = when(is_partition_date(log_date), log_date).otherwise(
        concat(click_day, lit("-undated"))
    )
    return (
        get_timed_actions(actions, "user_id", "click_category_id")
        .groupBy(
            col("click_category_id").alias("category_id"),
            click_day.alias("click_day"),
            logged_day.alias("logged_day"),
        )
        .agg(
            count("*").alias("click_count"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge counts and sketches across `logged_day` values into one row per category and day."""
    return sketches.groupBy("category_id", "click_day").agg(
        F.sum("click_count").alias("click_count"), hll_union_agg("users").alias("users")
    )


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users for each day and for the seven calendar days ending on that day."""
    week_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("click_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "category_id",
        "click_day",
        "click_count",
        hll_sketch_estimate("users").alias("approx_day_users"),
        hll_sketch_estimate(hll_union_agg("users").over(week_window)).alias(
            "approx_week_users"
        ),
    )
