"""Append-only feeds derived from the ad stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from footfall.ads.counts import allowed_clicks
from footfall.functions.times import epoch_hour
from footfall.runtime import run_concurrently
from footfall.sinks.journal import Journal
from footfall.sinks.partitions import append_batch, read_feed
from footfall.sources.ad_log import (
    CLICK_FIELDS,
    CLICK_SCHEMA,
    get_malformed_messages,
    parse_clicks,
)
from footfall.streaming.job import StreamJob, TableReader
from footfall.streaming.trends import is_overdue


class CleanFeedJob(StreamJob):
    """Writes parsed clicks, excluding blacklisted users, and quarantines malformed messages."""

    def __init__(self, spark: SparkSession, folder: str, read_blacklist: TableReader):
        super().__init__(spark, folder)
        self._read_blacklist = read_blacklist
        self._path = f"{folder}/clean_clicks"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = allowed_clicks(batch, self._read_blacklist()).select(
            "message_id", *CLICK_FIELDS
        )
        run_concurrently(
            self.spark,
            lambda: append_batch(clicks, self._path, batch_id),
            lambda: append_batch(
                get_malformed_messages(batch),
                f"{self.folder}/malformed_messages",
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return read_feed(self.spark, self._path, f"message_id bigint, {CLICK_SCHEMA}")


class DistinctClicksJob(StreamJob):
    """Deduplicates clicks and drops messages that exceed the allowed lateness.

    No watermark is used, so messages from a lagging partition or file are still processed. Each
    batch is deduplicated only against stored clicks from the same event-time hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hour = epoch_hour(unix_seconds("click_time"))
        self._clicks = Journal(spark, f"{folder}/distinct_clicks", CLICK_SCHEMA, hour)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_clicks(stream).filter(~is_overdue()).select(*CLICK_FIELDS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._clicks.append(batch_id, self._clicks.unseen(batch_id, batch))

    def result(self) -> DataFrame:
        return self._clicks.read()
