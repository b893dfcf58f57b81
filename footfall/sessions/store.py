"""A persistent session table, updated incrementally from each load of actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
)

from footfall.runtime import cached
from footfall.sessions.summary import (
    session_actions,
    aggregate_session_spans,
    with_span_times,
)
from footfall.sinks.incremental import KeyedTable

_SCHEMA = (
    "session_id string, start_second bigint, end_second bigint, step_length bigint, "
    "categories array<bigint>, first_load int, last_load int"
)


class SessionStore:
    """Stores mergeable session aggregates, so earlier loads never need to be reprocessed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _SCHEMA, ["session_id"], merge_on_write=False
        )

    def merge(self, load_id: int, actions: DataFrame) -> None:
        """Merge a load into the affected sessions. Load ids must be in ascending order."""
        incoming = aggregate_session_spans(
            session_actions(actions),
            collect_set("click_category_id").alias("categories"),
            lit(load_id).alias("first_load"),
            lit(load_id).alias("last_load"),
        ).select(*self._table.columns)
        with cached(incoming):
            existing = self._table.read(before=load_id).join(
                incoming, "session_id", "semi"
            )
            merged = (
                incoming.unionByName(existing)
                .groupBy("session_id")
                .agg(
                    F.min("start_second").alias("start_second"),
                    F.max("end_second").alias("end_second"),
                    F.sum("step_length").alias("step_length"),
                    array_distinct(flatten(collect_list("categories"))).alias(
                        "categories"
                    ),
                    F.min("first_load").alias("first_load"),
                    F.max("last_load").alias("last_load"),
                )
            )
            self._table.upsert(load_id, merged)

    def sessions(self) -> DataFrame:
        """Return one row per session across all committed loads."""
        return with_span_times(self._table.read()).select(
            "session_id",
            "start_time",
            "end_time",
            "visit_length",
            "step_length",
            size("categories").cast("long").alias("category_count"),
            "first_load",
            "last_load",
        )
