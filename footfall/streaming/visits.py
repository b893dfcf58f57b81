"""Incremental sessionization of out-of-order actions into visits per session."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, greatest, lit, sequence

from footfall.functions.times import epoch_hour
from footfall.operators.timeline import (
    aggregate_activity_spans,
    merge_spans,
    assign_visit_numbers,
)
from footfall.runtime import cached
from footfall.sessions.summary import session_actions, with_span_times
from footfall.sinks.journal import Journal
from footfall.streaming.job import StreamJob
from footfall.users.activity import VISIT_GAP_SECONDS

_SCHEMA = "session_id string, start_second bigint, end_second bigint, step_length bigint, sign int"
_VISIT_COLUMNS = ("session_id", "start_second", "end_second", "step_length")


def _hours_spanned() -> Column:
    """Build a partition key from a visit's start and end hours.

    The end hour is at least the start hour plus one, so that short visits share a partition.
    """
    start_hour = epoch_hour(col("start_second"))
    end_hour = epoch_hour(col("end_second"))
    return concat_ws("_", start_hour, greatest(end_hour, start_hour + 1))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum inserts (`sign` 1) and retractions (-1) per visit, dropping those that net to zero."""
    net_changes = changes.groupBy(*_VISIT_COLUMNS).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_changes.filter("sign != 0")


class SessionVisitsJob(StreamJob):
    """Splits sessions into visits at inactivity gaps longer than `gap` seconds.

    A late action may extend or merge visits. Spark's session windows require a watermark, which
    drops late actions, so this job uses the stored visits as its state instead, partitioned by
    start and end hour. Each batch merges its actions with the same sessions' visits in nearby
    hours and retracts the visits it supersedes.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = VISIT_GAP_SECONDS):
        super().__init__(spark, folder)
        self._gap = gap
        self._visits = Journal(
            spark, f"{folder}/session_visits", _SCHEMA, _hours_spanned()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spans = aggregate_activity_spans(
            session_actions(batch), ["session_id"], "action_second", self._gap
        )
        with cached(spans.select(*_VISIT_COLUMNS)) as new_spans:
            changelog = self._visits.read(batch_id, self._near(new_spans))
            stored_visits = _compute_net_changes(
                changelog.join(new_spans, "session_id", "semi")
            ).select(*_VISIT_COLUMNS)
            numbered_spans = assign_visit_numbers(
                new_spans.union(stored_visits), ["session_id"], self._gap
            )
            merged_visits = merge_spans(
                numbered_spans, "session_id", "visit_no"
            ).select(*_VISIT_COLUMNS, lit(1))
            self._visits.append(
                batch_id,
                _compute_net_changes(
                    stored_visits.withColumn("sign", lit(-1)).union(merged_visits)
                ),
            )

    def _near(self, spans: DataFrame) -> Callable[[str], bool]:
        """Return a filter for partitions that may contain visits within the gap of any span."""
        start = col("start_second") - self._gap
        end = col("end_second") + self._gap
        covered_hours = spans.select(
            explode(sequence(epoch_hour(start), epoch_hour(end)))
        )
        hours = sorted(row[0] for row in covered_hours.distinct().collect())

        def overlaps_hours(partition: str) -> bool:
            start_hour, end_hour = map(int, partition.split("_"))
            return bisect_left(hours, start_hour) < bisect_right(hours, end_hour)

        return overlaps_hours

    def result(self) -> DataFrame:
        return with_span_times(_compute_net_changes(self._visits.read())).select(
            "session_id", "start_time", "end_time", "visit_length", "step_length"
        )
