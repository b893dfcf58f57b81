"""Append-only Parquet tables that support partition pruning by time period."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.runtime import rebind_to_session, create_literal_table
from footfall.sinks.folder import Folder
from footfall.sinks.partitions import list_partitions


class Journal:
    """An append-only table partitioned by `period`, such as an hour, and then by batch id."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period_expr: Column
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._period = period_expr.cast("string")
        self._no_rows = create_literal_table(spark, [], schema)
        self.columns = self._no_rows.columns

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently. A retry adds only the periods not yet published."""
        staging_dir = f".{uuid.uuid4().hex}"
        output_df = rebind_to_session(self._spark, df).select(
            *self.columns, self._period.alias("period")
        )
        writer = output_df.hint("rebalance", "period").write.partitionBy("period")
        writer.parquet(f"{self._folder.path}/{staging_dir}")
        for entry in self._folder.names(staging_dir):
            target = f"{entry}/batch_id={batch_id}"
            if entry.startswith("period=") and not self._folder.exists(target):
                self._folder.publish(f"{staging_dir}/{entry}", target)
        self._folder.remove(staging_dir)

    def read(
        self, before: int | None = None, periods: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batches `before` an id and to matching `periods`."""
        path = self._folder.path
        partition_dirs = list_partitions(self._spark, path, "period")
        selected_paths = [
            f"{path}/{partition_dirs[period]}"
            for period in filter(periods, partition_dirs)
        ]
        if not selected_paths:
            return self._no_rows
        reader = self._spark.read.schema(
            f"{self._schema}, period string, batch_id bigint"
        )
        df = reader.option("basePath", path).parquet(*selected_paths)
        df = df if before is None else df.filter(col("batch_id") < before)
        return df.select(*self.columns)

    def periods(self) -> list[str]:
        """List the periods that contain data."""
        return list(list_partitions(self._spark, self._folder.path, "period"))

    def periods_of(self, df: DataFrame) -> Callable[[str], bool]:
        """Return a `periods` predicate for `read` that matches the periods of `df`."""
        return {
            row[0] for row in df.select(self._period).distinct().collect()
        }.__contains__

    def unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Deduplicate `df` and drop rows found in earlier batches. `df` must not contain nulls."""
        existing = self.read(batch_id, self.periods_of(df))
        return df.select(*self.columns).distinct().join(existing, self.columns, "anti")
