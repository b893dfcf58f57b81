"""Click aggregations shared by the batch and streaming ad jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_seconds

from footfall.functions.times import (
    HOUR,
    MINUTE,
    date_key,
    format_date,
    floor_to_multiple,
    format_hour,
    format_minute,
)
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import get_top_n_per_group
from footfall.sources.ad_log import parse_clicks

USER_KEY = ("click_date", "user_id", "ad_id")
STAT_KEY = ("date_key", "province", "city", "ad_id")
PROVINCE_DAY_KEY = ("date_key", "province")

USER_COUNT_SCHEMA = (
    "click_date string, user_id bigint, ad_id bigint, click_count bigint"
)
STAT_SCHEMA = (
    "date_key string, province string, city string, ad_id bigint, click_count bigint"
)
TOP_ADS_SCHEMA = (
    "date_key string, province string, ad_id bigint, ad_rank int, click_count bigint"
)

INTERVAL_SECONDS = 5
TOP_N_ADS = 3
TREND_WINDOW = HOUR
TREND_SLIDE = 10


def allowed_clicks(messages: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the well-formed clicks from users who are not on the blacklist."""
    return exclude_users(parse_clicks(messages), blacklist)


def exclude_users(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Filter out clicks from `users` with an anti join."""
    return join_lookup(
        clicks, users.select("user_id"), "user_id", "anti", spread_by="message_id"
    )


def _click_count() -> Column:
    return count("*").alias("click_count")


def count_user_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, user and ad."""
    counts = clicks.groupBy("click_day", "user_id", "ad_id").agg(_click_count())
    return with_click_date(counts).select(*USER_KEY, "click_count")


def with_click_date(df: DataFrame) -> DataFrame:
    """Add `click_date`, the string form of `click_day` used to key the stored per-user totals."""
    return df.withColumn("click_date", col("click_day").cast("string"))


def aggregate_carryover(carryover: DataFrame) -> DataFrame:
    """Sum the carryover counts into one `carried_count` per day, user and ad."""
    return carryover.groupBy(*USER_KEY).agg(F.sum("click_count").alias("carried_count"))


def count_daily_clicks(
    clicks: DataFrame, *keys: str, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """Count clicks per `date_key` and `keys`, with any `extra` aggregates. Supports streaming."""
    counts = clicks.groupBy("click_day", *keys).agg(_click_count(), *extra)
    return counts.select(
        date_key(col("click_day")).alias("date_key"), *counts.columns[1:]
    )


def top_ads(counts: DataFrame, top_n: int = TOP_N_ADS) -> DataFrame:
    """Return the most clicked ads per day and province, from counts at that grain or finer."""
    totals = counts.groupBy(*PROVINCE_DAY_KEY, "ad_id").agg(
        F.sum("click_count").alias("click_count")
    )
    ranked = get_top_n_per_group(
        totals, PROVINCE_DAY_KEY, [desc("click_count"), "ad_id"], top_n, "ad_rank"
    )
    return ranked.select(*PROVINCE_DAY_KEY, "ad_id", "ad_rank", "click_count")


def click_minute() -> Column:
    """Return the click time truncated to the minute, in epoch seconds."""
    return floor_to_multiple(col("click_second"), MINUTE).alias("minute")


def arrival_second() -> Column:
    """Return the time the broker received the message, in epoch seconds."""
    return unix_seconds("arrival_time")


def arrival_interval() -> Column:
    """Return the start of the five-second arrival interval, when blacklist changes take effect."""
    return floor_to_multiple(arrival_second(), INTERVAL_SECONDS)


def trend_key() -> list[Column]:
    """Return the trend key columns: `minute` formatted as date, hour and minute, plus `ad_id`."""
    minute = col("minute")
    return [
        format_date(minute).alias("click_date"),
        format_hour(minute).alias("click_hour"),
        format_minute(minute).alias("click_minute"),
        col("ad_id"),
    ]


def aggregate_click_trend(counts: DataFrame) -> DataFrame:
    """Sum click counts by `minute` and ad, and label them with their date, hour and minute."""
    totals = counts.groupBy("minute", "ad_id").agg(
        F.sum("click_count").alias("click_count")
    )
    return totals.select(*trend_key(), "click_count")
