"""Running daily counts and top-N rankings. There is no watermark, so late clicks always count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from footfall.ads.counts import (
    PROVINCE_DAY_KEY,
    STAT_KEY,
    STAT_SCHEMA,
    TOP_ADS_SCHEMA,
    allowed_clicks,
    count_daily_clicks,
    top_ads,
)
from footfall.functions.times import epoch_to_date
from footfall.operators.joins import join_lookup
from footfall.operators.ranking import get_top_n_per_group
from footfall.products.areas import TOP_PRODUCT_COUNT, filter_product_clicks
from footfall.runtime import cached
from footfall.sinks.incremental import CountTable, KeyedTable
from footfall.sources.actions import get_timed_actions
from footfall.streaming.job import StreamJob, TableReader


def update_top_n(
    table: KeyedTable,
    batch_id: int,
    updated_counts: DataFrame,
    item_cols: Sequence[str],
    n: int,
    rank_col: str,
) -> None:
    """Recompute the top `n` for each group in `updated_counts`; `item_cols` must start with the ID.

    Counts only increase, so the new top N is a subset of the stored top N and the top N of the
    updated rows.
    """
    group_cols = table.keys
    order_by = [desc("click_count"), item_cols[0]]
    with cached(
        get_top_n_per_group(updated_counts, group_cols, order_by, n, rank_col)
    ) as batch_top_n:
        stored_top_n = table.read(
            batch_id,
            table.partitions_of(batch_top_n),
            among=batch_top_n.select(*group_cols),
        )
        candidates = (
            stored_top_n.unionByName(batch_top_n)
            .groupBy(*group_cols, *item_cols)
            .agg(F.max("click_count").alias("click_count"))
        )
        table.upsert(
            batch_id, get_top_n_per_group(candidates, group_cols, order_by, n, rank_col)
        )


class AdStatJob(StreamJob):
    """Maintains `ad_stat`: daily clicks per province, city and ad, excluding blacklisted users."""

    def __init__(self, spark: SparkSession, folder: str, read_blacklist: TableReader):
        super().__init__(spark, folder)
        self._read_blacklist = read_blacklist
        partition_col = col("date_key")
        self._stat = CountTable(
            spark, f"{folder}/ad_stat", STAT_SCHEMA, STAT_KEY, partition_col
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = allowed_clicks(batch, self._read_blacklist())
        self._stat.add(
            batch_id, count_daily_clicks(clicks, "province", "city", "ad_id")
        )

    def result(self) -> DataFrame:
        return self._stat.read()


class TopAdsJob(AdStatJob):
    """Maintains `ad_stat` and `ad_province_top3`, the most clicked ads per day and province."""

    def __init__(self, spark: SparkSession, folder: str, read_blacklist: TableReader):
        super().__init__(spark, folder, read_blacklist)
        self._top = KeyedTable(
            spark,
            f"{folder}/ad_province_top3",
            TOP_ADS_SCHEMA,
            PROVINCE_DAY_KEY,
            col("date_key"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        self._top.upsert(
            batch_id, top_ads(self._stat.read_touched(batch_id, *PROVINCE_DAY_KEY))
        )

    def result(self) -> DataFrame:
        return self._top.read()


class TopProductsJob(StreamJob):
    """Maintains the most clicked catalogue products per day and sales area.

    The number of counters grows with the catalogue, so they are kept in Spark's state store and
    each micro-batch contains only the updated counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cities: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder)
        self._areas = cities.select("city_id", "area")
        self._names = products.select("product_id", "product_name")
        self._top = KeyedTable(
            spark,
            f"{folder}/area_daily_top3_product",
            "click_day date, area string, product_id bigint, product_rank int, click_count bigint, "
            "product_name string",
            ["click_day", "area"],
            col("click_day"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        clicks = join_lookup(
            filter_product_clicks(get_timed_actions(stream)), self._areas, "city_id"
        )
        click_day = epoch_to_date(col("action_second")).alias("click_day")
        return clicks.groupBy(click_day, "area", "product_id").agg(
            count("*").alias("click_count")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        product_names = join_lookup(
            self._names, batch.select("product_id"), "product_id", "semi"
        )
        updated_counts = batch.join(product_names.distinct(), "product_id")
        item_cols = ["product_id", "product_name"]
        update_top_n(
            self._top,
            batch_id,
            updated_counts,
            item_cols,
            TOP_PRODUCT_COUNT,
            "product_rank",
        )

    def result(self) -> DataFrame:
        return self._top.read()
