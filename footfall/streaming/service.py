"""Ad click services that store their results and blacklist in the front-end database."""

from pyspark.sql import DataFrame, SparkSession

from footfall.ads.abuse import DAILY_CLICK_LIMIT
from footfall.ads.counts import USER_KEY
from footfall.database import Database
from footfall.runtime import create_literal_table
from footfall.sinks.incremental import SnapshotTable
from footfall.sources.tables import SCHEMAS
from footfall.streaming.ad_job import AdClickJob
from footfall.streaming.blacklist import totals_of
from footfall.streaming.trends import TREND_KEY

BLACKLIST_TABLE = "ad_blacklist"
TREND_TABLE = "ad_click_trend"


class AdClickService(AdClickJob):
    """Publishes each batch's changes and reloads the blacklist from the database for every batch.

    Users added to the database's `ad_blacklist` are filtered out starting with the next batch.
    Users removed from it are counted again until one of their clicks leaves a daily total at or
    above the limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database,
        carryover: DataFrame,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        schema = SCHEMAS[BLACKLIST_TABLE]
        empty_blacklist = create_literal_table(spark, [], schema)
        super().__init__(spark, folder, empty_blacklist, carryover, limit)
        self.database = database
        self._seen_blacklist = SnapshotTable(
            spark, f"{folder}/blacklist_as_seen", schema
        )
        database.create(empty_blacklist, BLACKLIST_TABLE, ["user_id"])
        if not self.users.has_counted():
            database.upsert(self.users.totals(), "ad_user_click_count", USER_KEY)

    def barred_users(self, batch_id: int) -> DataFrame:
        """Return the database blacklist, snapshotted so that a retried batch sees the same rows."""
        self._seen_blacklist.replace(
            batch_id, self.database.read(BLACKLIST_TABLE, "user_id")
        )
        return self._seen_blacklist.read(before=batch_id + 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process and publish a batch. Totals are absolute values, so publishing is idempotent."""
        super().process(batch, batch_id)
        blacklist_updates, _ = self.users.listings.changes(batch_id)
        self.database.upsert(
            blacklist_updates.select("user_id"), BLACKLIST_TABLE, ["user_id"]
        )
        self.database.upsert(totals_of(batch), "ad_user_click_count", USER_KEY)
        retractions = self.stat.additions(batch_id).filter("click_count < 0")
        for table_name, keys, (upserts, deletes) in (
            (
                "ad_stat",
                self.stat.keys,
                (self.stat.read_touched(batch_id), retractions),
            ),
            ("ad_province_top3", self.top.keys, self.top.changes(batch_id)),
            (TREND_TABLE, TREND_KEY, self.trend.changes(batch_id)),
        ):
            self.database.upsert(upserts, table_name, keys, deletes)

    def result(self) -> DataFrame:
        """Read the published `ad_stat` table from the database."""
        self.database.create(self.stat.read(), "ad_stat", self.stat.keys)
        return self.database.read("ad_stat", split_by="ad_id")


class TrendHistoryService(AdClickJob):
    """Ad click job that publishes only the trend: the latest and peak count for each minute.

    Rows remain in the database after their minute leaves the window. A row is retracted only if a
    batch ended partway through a five-second interval and the rest of that interval blacklists
    every user who contributed to the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database,
        blacklist: DataFrame,
        carryover: DataFrame,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, folder, blacklist, carryover, limit)
        self.database = database

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        upserts, deletes = self.trend.changes(batch_id)
        self.database.upsert(upserts, TREND_TABLE, TREND_KEY, deletes)

    def result(self) -> DataFrame:
        """Read the published `ad_click_trend` table from the database."""
        self.database.create(self.trend.history(), TREND_TABLE, TREND_KEY)
        return self.database.read(TREND_TABLE, split_by="ad_id")
