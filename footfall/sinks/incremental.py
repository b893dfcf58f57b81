"""Incremental Parquet tables with exactly-once commits for loads and streaming micro-batches.

Parquet has no MERGE, so a batch writes its own rows, rewrites the affected partitions to new
directories, and then creates one small commit file listing the active directories. Commits are:

- idempotent: a replayed batch finds its commit and is a no-op;
- atomic: a partially written batch is never visible, and the previous version stays readable.

This suits partitions whose size does not grow with traffic, such as daily counts per location
and ad. Each table supports a single writer at a time and requires consecutive batch ids.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from footfall.runtime import rebind_to_session, create_literal_table
from footfall.sinks.commit_log import OPENING_BATCH, Commit, CommitLog, Layer
from footfall.sinks.folder import Folder


class IncrementalTable:
    """Base class handling commits and reads. Subclasses define how rows merge across batches."""

    _extra_schema = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_expr: Column | None = None,
        merge_on_write: bool = True,
    ):
        """Initialize the table. `partition_expr`, typically a day, must be derived from `keys`.

        If `merge_on_write` is false, each batch is kept as a separate layer and merged on read.
        """
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self._stored_schema = schema + self._extra_schema
        self._no_rows = create_literal_table(spark, [], self._stored_schema)
        self._partition = partition_expr
        self._merge_on_write = merge_on_write
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)

    def read(
        self,
        before: int | None = None,
        partitions: Callable[[str], bool] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot `before` a recent batch.

        `partitions` is a partition pruning predicate. `among` holds values for a subset of the key
        columns; only matching rows are merged and returned. Key comparison is null-safe.
        """

        def scan(layer_groups: Iterable[list[Layer]]) -> DataFrame:
            stored = self._scan(
                layer for part_layers in layer_groups for layer in part_layers
            )
            if among is None:
                return stored
            join_conditions = [
                expr(f"stored.{key} <=> wanted.{key}") for key in among.columns
            ]
            return stored.alias("stored").join(
                among.alias("wanted"), join_conditions, "semi"
            )

        layers = self._log.latest(before).layers
        selected = [
            part_layers
            for part, part_layers in layers.items()
            if partitions is None or partitions(part)
        ]
        df = scan(part_layers for part_layers in selected if len(part_layers) == 1)
        if uncompacted := [
            part_layers for part_layers in selected if len(part_layers) > 1
        ]:
            df = df.unionByName(self._combine(scan(uncompacted)))
        return self._visible(df).select(*self.columns)

    def partitions_of(self, df: DataFrame) -> Callable[[str], bool]:
        """Return a `partitions` predicate for `read` that matches the partitions of `df`."""
        partition_values = (
            df.select(self._partition.cast("string")).distinct().collect()
        )
        return {row[0] for row in partition_values}.__contains__

    def has_taken(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, making a replay a no-op."""
        last_batch_id = self._log.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def skip(self, batch_id: int) -> None:
        """Commit an empty batch."""
        self._commit(batch_id, None)

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge stored rows from multiple batches into their current state."""
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        """Filter tombstones out of the merged rows."""
        return df

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._fields
            ]
        )

    def _batch_rows(self, batch_id: int) -> DataFrame:
        return self._scan(self._log.read(batch_id).changes.values())

    def _scan(self, layers: Iterable[Layer]) -> DataFrame:
        paths = [f"{self._folder.path}/{layer}" for layer in layers]
        if not paths:
            return self._no_rows
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit(
        self, batch_id: int, df: DataFrame | None, keep_earlier: bool = True
    ) -> None:
        last_batch_id = self._log.last_batch()
        if last_batch_id is not None and last_batch_id >= batch_id:
            return
        if last_batch_id not in (None, OPENING_BATCH, batch_id - 1):
            raise ValueError(
                f"batch {batch_id} cannot follow {last_batch_id} in {self._folder.path}"
            )
        layers = self._log.latest().layers if keep_earlier else {}
        changes = {} if df is None else self._write(batch_id, df)
        for part, layer in changes.items():
            layers.setdefault(part, []).append(layer)
        self._log.add(batch_id, Commit(self._merged(batch_id, layers), changes))

    def _merged(
        self, batch_id: int, layers: dict[str, list[Layer]]
    ) -> dict[str, list[Layer]]:
        """Return `layers` with each partition compacted to one layer, if merging on write."""
        unchanged = {
            part: part_layers
            for part, part_layers in layers.items()
            if len(part_layers) == 1
        }
        if not self._merge_on_write or unchanged == layers:
            return layers
        df = self._scan(
            layer
            for part_layers in layers.values()
            if len(part_layers) > 1
            for layer in part_layers
        )
        compacted = self._write(batch_id, self._visible(self._combine(df)))
        return unchanged | {part: [layer] for part, layer in compacted.items()}

    def _write(self, batch_id: int, df: DataFrame) -> dict[str, Layer]:
        """Write `df` to a new directory and return the layer of each partition written."""
        dir_name = self._log.new_folder(batch_id)
        path = f"{self._folder.path}/{dir_name}"
        df = rebind_to_session(self.spark, df)
        if self._partition is None:
            df.write.parquet(path)
            return {"": dir_name}
        output_df = df.withColumn("part", self._partition.cast("string"))
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        return {
            unquote(entry.removeprefix("part=")): f"{dir_name}/{entry}"
            for entry in self._folder.names(dir_name)
            if entry.startswith("part=")
        }


class AggregateTable(IncrementalTable):
    """A table with one row per key, aggregated across batches."""

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Merge `df` into existing keys and insert new ones. `df` may contain duplicate keys."""
        self._commit(batch_id, self._combine(self._typed(df)))

    def additions(self, batch_id: int) -> DataFrame:
        """Return the per-key deltas of a recent batch."""
        return self._batch_rows(batch_id)

    def read_touched(self, batch_id: int, *group_columns: str) -> DataFrame:
        """Read totals as of a recent batch for the keys, or `group_columns` groups, it updated."""
        layers, changes = self._log.read(batch_id)
        updated_partitions = {
            part: layer
            for part, layer in changes.items()
            if layers.get(part) != [layer]
        }
        updated_keys = self._scan(updated_partitions.values()).select(
            *(group_columns or self.keys)
        )
        updated_keys = updated_keys.distinct() if group_columns else updated_keys
        updated_rows = self.read(
            batch_id + 1, updated_partitions.__contains__, among=updated_keys
        )
        # Partitions created by this batch contain only its keys, so they need no key filter.
        new_partition_rows = self._scan(
            layer for part, layer in changes.items() if part not in updated_partitions
        )
        return updated_rows.unionByName(self._visible(new_partition_rows))


class CountTable(AggregateTable):
    """A table of counts per key. Every non-key column is summed across batches."""

    @property
    def counts(self) -> list[str]:
        """The names of the count columns."""
        return [name for name in self.columns if name not in self.keys]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.counts]
        )


class NetCountTable(CountTable):
    """A count table supporting retractions via negative deltas. Drops keys with all-zero counts."""

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(reduce(or_, [col(name) != 0 for name in self.counts]))


class KeyedTable(IncrementalTable):
    """A table upserted by key. A key may have one row or a small group of rows."""

    _extra_schema = ", _batch bigint, _cleared boolean"

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
        is_deleted: Column | bool = False,
    ) -> None:
        """Replace all stored rows for the keys in `df`, leaving other keys unchanged.

        Stored rows for keys in `cleared` are deleted even if `df` has no replacement. Rows matching
        `is_deleted` are tombstones: they delete their key in the same way and are hidden on read.
        """
        batch_df = self._typed(df).withColumn("_cleared", lit(is_deleted))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, lit(True).alias("_cleared"))
            batch_df = batch_df.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            batch_id, batch_df.withColumn("_batch", lit(batch_id).cast("long"))
        )

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the upserted rows and deleted keys of a recent batch."""
        batch_df = self._batch_rows(batch_id)
        deleted_keys = batch_df.filter("_cleared").select(*self.keys)
        return self._visible(batch_df).select(*self.columns), deleted_keys

    def _combine(self, df: DataFrame) -> DataFrame:
        latest_batch_window = Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        return (
            df.withColumn("_age", rank().over(latest_batch_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_cleared"))


class SnapshotTable(IncrementalTable):
    """A table of transient state that every batch fully overwrites."""

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._commit(batch_id, self._typed(df), keep_earlier=False)
