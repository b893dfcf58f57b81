"""Incremental loaders for the ad tables. Each numbered batch load is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from footfall.ads.counts import (
    PROVINCE_DAY_KEY,
    STAT_KEY,
    STAT_SCHEMA,
    TOP_ADS_SCHEMA,
    USER_COUNT_SCHEMA,
    USER_KEY,
    count_daily_clicks,
    top_ads,
    count_user_daily_clicks,
)
from footfall.functions.numbers import sum_if
from footfall.runtime import cached
from footfall.sinks.commit_log import OPENING_BATCH
from footfall.sinks.incremental import CountTable, KeyedTable


class UserCountLoader:
    """Maintain clicks per day, user and ad. A load rewrites affected days with one row per key."""

    def __init__(self, spark: SparkSession, output_dir: str, carryover: DataFrame):
        path = f"{output_dir}/ad_user_click_count"
        day = col("click_date").try_cast("date")
        self.table = CountTable(spark, path, USER_COUNT_SCHEMA, USER_KEY, day)
        self.table.add(OPENING_BATCH, carryover)

    def apply(self, load_id: int, clicks: DataFrame) -> None:
        """Add the load's clicks to the stored totals."""
        self.table.add(load_id, count_user_daily_clicks(clicks))

    def changes(self, load_id: int) -> DataFrame:
        """Return each key's total before and after a load, with the delta and change type."""
        version = col("version")
        old, added, merged = (
            df.withColumn("version", lit(name))
            for name, df in (
                ("old", self.table.read(before=load_id)),
                ("added", self.table.additions(load_id)),
                ("merged", self.table.read(before=load_id + 1)),
            )
        )
        change_kind = (
            when(~bool_or(version == "added"), "unchanged")
            .when(bool_or(version == "old"), "updated")
            .otherwise("inserted")
        )
        return (
            old.unionByName(added)
            .unionByName(merged)
            .groupBy(*USER_KEY)
            .agg(
                sum_if(version == "old", "click_count").alias("old_count"),
                sum_if(version == "added", "click_count").alias("added_count"),
                sum_if(version == "merged", "click_count").alias("click_count"),
                change_kind.alias("change_kind"),
            )
        )


class StatLoader:
    """Maintain daily clicks per province, city and ad, tracking each row's last load."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"{STAT_SCHEMA}, last_load int, previous_count bigint"
        self.table = KeyedTable(
            spark, f"{output_dir}/ad_stat", schema, STAT_KEY, col("date_key")
        )

    def apply(self, load_id: int, clicks: DataFrame) -> None:
        """Upsert the cumulative total for every key with clicks in this load."""
        with cached(
            count_daily_clicks(clicks, "province", "city", "ad_id")
        ) as new_counts:
            existing = self.table.read(load_id, self.table.partitions_of(new_counts))
            previous = existing.select(
                *STAT_KEY, col("click_count").alias("previous_count")
            )
            total = col("click_count") + coalesce("previous_count", lit(0))
            updates = new_counts.join(previous, list(STAT_KEY), "left")
            self.table.upsert(
                load_id,
                updates.withColumns({"click_count": total, "last_load": lit(load_id)}),
            )


class TopAdsLoader:
    """Maintain the top ads per day and province, tracking the last load to replace each group."""

    def __init__(self, spark: SparkSession, output_dir: str):
        day = col("date_key")
        self._counts = CountTable(
            spark,
            f"{output_dir}/ad_province_clicks",
            "date_key string, province string, ad_id bigint, click_count bigint",
            [*PROVINCE_DAY_KEY, "ad_id"],
            day,
        )
        schema = f"{TOP_ADS_SCHEMA}, last_load int"
        self.table = KeyedTable(
            spark, f"{output_dir}/ad_province_top3", schema, PROVINCE_DAY_KEY, day
        )

    def apply(self, load_id: int, clicks: DataFrame) -> None:
        """Recompute the ranking for every day and province with clicks in this load."""
        self._counts.add(load_id, count_daily_clicks(clicks, "province", "ad_id"))
        ranked_ads = top_ads(self._counts.read_touched(load_id, *PROVINCE_DAY_KEY))
        self.table.upsert(load_id, ranked_ads.withColumn("last_load", lit(load_id)))
