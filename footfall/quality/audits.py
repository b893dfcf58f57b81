"""Audits for mismatches between event date and log date, and for rows dropped by lookup joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from footfall.functions.numbers import sum_if
from footfall.functions.times import (
    epoch_to_date,
    date_to_epoch,
    is_before,
    parse_clock,
    parse_day,
)


def audit_lateness(actions: DataFrame) -> DataFrame:
    """Count the actions per log date whose event time falls before, on or after that date."""
    log_day = col("log_day")
    event_day = col("event_day")
    is_late = is_before(event_day, log_day)
    return (
        actions.withColumn("second", parse_clock(col("action_time")))
        .groupBy("action_date", epoch_to_date(col("second")).alias("event_day"))
        .agg(count("*").alias("rows"), F.min("second").alias("earliest"))
        .withColumn("log_day", parse_day(col("action_date")))
        .groupBy("action_date", "log_day")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(is_late, "rows").alias("late_rows"),
            sum_if(event_day == log_day, "rows").alias("same_day_rows"),
            sum_if(is_before(log_day, event_day), "rows").alias("early_rows"),
            sum_if(event_day.isNull() | log_day.isNull(), "rows").alias(
                "unreadable_rows"
            ),
            F.max(when(is_late, date_to_epoch(log_day) - col("earliest"))).alias(
                "max_late_seconds"
            ),
        )
    )


def audit_lookup_coverage(
    actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Count actions with a null, matched or unmatched join key per log date and lookup table."""
    lookups = {
        "user": ("user_id", users.select("user_id")),
        "city": ("city_id", cities.select("city_id")),
        "product": ("click_product_id", products.select("product_id")),
    }
    key_counts = (
        actions.select(
            "action_date",
            *[col(join_key).alias(name) for name, (join_key, _) in lookups.items()]
        )
        .unpivot("action_date", list(lookups), "lookup_name", "id")
        .groupBy("action_date", "lookup_name", "id")
        .agg(count("*").alias("rows"))
    )
    key_tables = [
        df.toDF("id").withColumn("lookup_name", lit(name))
        for name, (_, df) in lookups.items()
    ]
    lookup_keys = (
        reduce(DataFrame.union, key_tables).distinct().withColumn("found", lit(True))
    )
    is_unmatched = col("id").isNotNull() & col("found").isNull()
    return (
        key_counts.join(lookup_keys, ["lookup_name", "id"], "left")
        .groupBy("action_date", "lookup_name")
        .agg(
            sum_if(col("id").isNull(), "rows").alias("null_rows"),
            sum_if(col("found"), "rows").alias("matched_rows"),
            sum_if(is_unmatched, "rows").alias("unknown_rows"),
            count_if(is_unmatched).alias("unknown_ids"),
        )
    )
