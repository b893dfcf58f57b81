"""Page flow conversion rates, updated incrementally from actions that may arrive out of order."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.times import epoch_hour, floor_to_multiple
from footfall.operators.timeline import TIME_BUCKET_SECONDS
from footfall.pages.conversion import (
    FLOW_SCHEMA,
    get_flow_steps,
    compute_rates_from_counts,
)
from footfall.pages.steps import page_steps, filter_page_views
from footfall.runtime import cached, create_literal_table
from footfall.sinks.commit_log import OPENING_BATCH
from footfall.sinks.incremental import SnapshotTable
from footfall.sinks.journal import Journal
from footfall.streaming.job import StreamJob

# Home, search, product, order and payment pages.
PURCHASE_FLOW = (1, 2, 3, 4, 5)

_STEP_KEYS = ("session_id", "action_second", "page_id")
_TIMELINE_KEYS = ("session_id", "sign")
_TIME_BUCKET_KEYS = (*_TIMELINE_KEYS, "stretch")


def _action_hour() -> Column:
    return epoch_hour(col("action_second")).alias("hour")


def _build_signed_timelines(
    existing_steps: DataFrame, new_steps: DataFrame
) -> DataFrame:
    """Build sorted, time-bucketed timelines with (`sign` 1) and without (`sign` -1) `new_steps`."""
    existing_df = existing_steps.withColumns(
        {"is_new": lit(False), "sign": explode(lit([1, -1]))}
    )
    new_df = new_steps.withColumns({"is_new": lit(True), "sign": lit(1)})
    return (
        existing_df.unionByName(new_df)
        .withColumn(
            "stretch", floor_to_multiple(col("action_second"), TIME_BUCKET_SECONDS)
        )
        .repartition(*_TIME_BUCKET_KEYS)
        .sortWithinPartitions(*_TIME_BUCKET_KEYS, "action_second", "page_id")
    )


class PageFlowJob(StreamJob):
    """Maintains conversion rates for `flow`. A late action retracts the transition it splits.

    Steps are stored in a journal partitioned by hour, and Spark's keyed state tracks each
    session's active hours. For each of its sessions, a batch reads the affected hours plus the
    previous and next active hours, regardless of the gap. Totals are updated by the delta between
    the counts with and without the batch's steps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, flow: Sequence[int] = PURCHASE_FLOW
    ):
        super().__init__(spark, folder)
        self._flow = tuple(flow)
        schema = "session_id string, action_second bigint, page_id bigint, views bigint"
        self._steps = Journal(spark, f"{folder}/page_steps", schema, _action_hour())
        self._rates = SnapshotTable(
            spark,
            f"{folder}/page_convert_rates",
            "step_no int, page_slice string, slice_count bigint, base_count bigint, "
            "convert_rate double",
        )
        empty_df = create_literal_table(spark, [], "step_no int, change bigint")
        self._rates.replace(OPENING_BATCH, self._rates_from(empty_df))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the page views with one row per session listing all its `active_hours`."""
        views = filter_page_views(stream).select(*_STEP_KEYS)
        hours = sort_array(collect_set(_action_hour())).alias("active_hours")
        return views.unionByName(
            views.groupBy("session_id").agg(hours), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        views = batch.filter("active_hours is null")
        sessions = batch.filter("active_hours is not null").select(
            "session_id", "active_hours"
        )
        with cached(self._hours_to_read(views, sessions)) as session_hours:
            hours = {
                str(row.hour)
                for row in session_hours.select("hour").distinct().collect()
            }
            journal_df = self._steps.read(batch_id, hours.__contains__).select(
                "*", _action_hour()
            )
            existing_steps = journal_df.join(
                session_hours, session_hours.columns, "semi"
            ).drop("hour")
            with cached(
                _build_signed_timelines(existing_steps, page_steps(views))
            ) as steps:
                # Once the cache is materialized, Spark knows its ordering and avoids another sort.
                self._steps.append(batch_id, steps.filter("is_new"))
                self._update_rates(steps, batch_id)

    def _hours_to_read(self, views: DataFrame, sessions: DataFrame) -> DataFrame:
        """Return each session's affected and adjacent active hours, up to the last stored hour."""
        last_stored_hour = max(map(int, self._steps.periods()), default=None)
        nearby_hours = explode(F.slice("active_hours", greatest("position", lit(1)), 3))
        affected_hours = views.select("session_id", _action_hour()).distinct()
        return (
            sessions.select("*", posexplode("active_hours").alias("position", "hour"))
            .select("session_id", "hour", nearby_hours.alias("nearby"))
            .filter(col("nearby") <= lit(last_stored_hour))
            .join(affected_hours, affected_hours.columns, "semi")
            .select("session_id", col("nearby").alias("hour"))
        )

    def _update_rates(self, steps: DataFrame, batch_id: int) -> None:
        rates = self._rates.read(before=batch_id)
        previous_counts = rates.select("step_no", "slice_count").union(
            rates.filter(col("step_no") == 1).select(lit(0), "base_count")
        )
        deltas = self._step_counts(self._summarize(steps))
        self._rates.replace(batch_id, self._rates_from(deltas.union(previous_counts)))

    def _summarize(self, steps: DataFrame) -> DataFrame:
        """Aggregate each time bucket into its first page, last page and `counts` per flow step."""
        window = Window.partitionBy(*_TIME_BUCKET_KEYS).orderBy(
            "action_second", "page_id"
        )
        page = col("page_id")
        previous_page = col("previous")
        views = col("views")

        def count_transitions(source: int, target: int) -> Column:
            transition_count = count_if((previous_page == source) & (page == target))
            if source != target:
                return transition_count
            return transition_count + sum_if(page == target, views - 1)

        counts = [
            sum_if(page == self._flow[0], views),
            *[count_transitions(*pair) for pair in pairwise(self._flow)],
        ]
        adjacent_pages = {
            "previous": lag(page).over(window),
            "next": lead(page).over(window),
        }
        return (
            steps.withColumns(adjacent_pages)
            .groupBy(*_TIME_BUCKET_KEYS)
            .agg(
                F.max(when(previous_page.isNull(), page)).alias("first_page"),
                F.max(when(col("next").isNull(), page)).alias("last_page"),
                array(*counts).alias("counts"),
            )
        )

    def _step_counts(self, summaries: DataFrame) -> DataFrame:
        """Return signed counts per flow step, including transitions across time buckets."""
        previous_page = lag("last_page").over(
            Window.partitionBy(*_TIMELINE_KEYS).orderBy("stretch")
        )
        sign = col("sign")
        boundary_counts = [
            (col("previous").eqNullSafe(source) & (col("first_page") == target)).cast(
                "long"
            )
            for source, target in pairwise(self._flow)
        ]
        signed_counts = [
            (col("counts")[i] + count) * sign
            for i, count in enumerate([0, *boundary_counts])
        ]
        return summaries.withColumn("previous", previous_page).select(
            posexplode(array(*signed_counts)).alias("step_no", "change")
        )

    def _rates_from(self, deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy("step_no").agg(F.sum("change").alias("slice_count"))
        flow_name = ",".join(map(str, self._flow))
        steps = [{"flow": flow_name, **step} for step in get_flow_steps(self._flow)]
        flow = create_literal_table(self.spark, steps, f"flow string, {FLOW_SCHEMA}")
        counts = flow.join(totals, "step_no", "left").fillna(0, ["slice_count"])
        return compute_rates_from_counts(counts, "flow")

    def result(self) -> DataFrame:
        return self._rates.read()
