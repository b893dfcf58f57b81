"""Attribution of payments in the action stream to clicks in the ad-click stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    timestamp_seconds,
    unix_millis,
)

from footfall.functions.times import HOUR, epoch_hour
from footfall.operators.joins import join_lookup
from footfall.runtime import cached, run_concurrently
from footfall.sinks.journal import Journal
from footfall.sinks.partitions import append_batch, read_feed
from footfall.sources.actions import get_timed_actions
from footfall.sources.ad_log import parse_clicks
from footfall.streaming.job import StreamJob

ATTRIBUTION_WINDOW_SECONDS = HOUR

_MATCH_SCHEMA = "message_id bigint, pay_time timestamp, user_id bigint, ad_id bigint, click_time timestamp"


class ConversionsJob(StreamJob):
    """Appends every pair of an ad click and a payment by the same user within the next hour.

    Either stream may lag arbitrarily, so state can never be evicted. A stream-stream join would
    keep both logs in the state store. Instead, events are stored in journals partitioned by hour,
    and each batch reads only the hours around its own rows. A match is written by the batch in
    which the second of its two events arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._path = f"{folder}/ad_conversions"
        event_schema = "user_id bigint, second bigint"
        hour = epoch_hour(col("second"))
        click_schema = (
            f"{event_schema}, message_id bigint, ad_id bigint, click_time timestamp"
        )
        self._clicks = Journal(spark, f"{folder}/clicks", click_schema, hour)
        self._payments = Journal(spark, f"{folder}/payments", event_schema, hour)

    def prepare(self, messages: DataFrame, actions: DataFrame) -> DataFrame:
        """Union clicks and payments into one stream; payments have a null `message_id`."""
        clicks = parse_clicks(messages).withColumnRenamed("click_second", "second")
        payment_actions = get_timed_actions(actions, "user_id", "pay_product_ids")
        payments = payment_actions.select(
            "user_id", col("action_second").alias("second")
        )
        return clicks.select(*self._clicks.columns).unionByName(
            payments, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = batch.filter("message_id is not null")
        payments = batch.filter("message_id is null")
        with cached(self._payments.unseen(batch_id, payments)) as new_payments:
            stored_clicks = _read_overlapping_hours(
                self._clicks, batch_id, new_payments, -ATTRIBUTION_WINDOW_SECONDS
            )
            all_payments = _read_overlapping_hours(
                self._payments, batch_id, clicks, ATTRIBUTION_WINDOW_SECONDS
            ).union(new_payments)
            matches = _join_clicks_to_payments(clicks, all_payments).union(
                _join_clicks_to_payments(stored_clicks, new_payments)
            )
            run_concurrently(
                self.spark,
                lambda: append_batch(matches, self._path, batch_id),
                lambda: self._clicks.append(batch_id, clicks),
                lambda: self._payments.append(batch_id, new_payments),
            )

    def result(self) -> DataFrame:
        return read_feed(self.spark, self._path, _MATCH_SCHEMA)


def _read_overlapping_hours(
    journal: Journal, before_batch_id: int, df: DataFrame, offset_seconds: int
) -> DataFrame:
    """Read the journal hours containing each event time in `df` or that time + `offset_seconds`."""
    window_bounds = explode(array("second", col("second") + offset_seconds)).alias(
        "second"
    )
    return journal.read(before_batch_id, journal.periods_of(df.select(window_bounds)))


def _join_clicks_to_payments(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Join on user and hour bucket, so each click is compared with only two hours of payments."""
    period = floor(col("second") / ATTRIBUTION_WINDOW_SECONDS)
    candidate_payments = payments.select(
        "user_id",
        timestamp_seconds("second").alias("pay_time"),
        explode(array(period - 1, period)).alias("period"),
    )
    delay_millis = unix_millis("pay_time") - unix_millis("click_time")
    clicks = clicks.withColumn("period", period)
    return (
        join_lookup(
            clicks, candidate_payments, ["user_id", "period"], spread_by="message_id"
        )
        .filter(delay_millis.between(0, ATTRIBUTION_WINDOW_SECONDS * 1000))
        .select("message_id", "pay_time", "user_id", "ad_id", "click_time")
    )
