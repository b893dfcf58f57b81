"""Partitioned Parquet tables where a rerun overwrites only its own partitions."""

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.runtime import create_literal_table
from footfall.sinks.folder import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    partition_values: Iterable[object] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the partitions of `column` present in `df` and return the full table.

    Existing partitions listed in `partition_values` are truncated if `df` has no rows for them.
    Rebalancing keeps the file count per partition low while still splitting large partitions
    across tasks.
    """
    spark = df.sparkSession
    table_folder = Folder(spark, path)
    target_values = {
        _NULL_PARTITION if value in (None, "") else str(value)
        for value in partition_values
    }
    existing_files = {
        name: set(table_folder.names(name))
        for value, name in list_partitions(spark, path, column).items()
        if value in target_values
    }
    (
        (df.hint("rebalance", column) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    for name, files in existing_files.items():
        if set(table_folder.names(name)) == files:
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{name}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each partition value of the table at `path` to its directory name."""
    prefix = f"{column}="
    names = [name for name in Folder(spark, path).names() if name.startswith(prefix)]
    return {unquote(name.removeprefix(prefix)): name for name in names}


def write_task_rows(df: DataFrame, path: str, task_ids: Iterable[int]) -> DataFrame:
    """Overwrite the given tasks' partitions in a shared result table.

    Returns the written rows. Partitions of other tasks are left unchanged.
    """
    ids = list(task_ids)
    table_df = replace_partitions(df, path, "task_id", ids, rebalance=False)
    return table_df.filter(col("task_id").isin(ids))


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if `path` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_with_backup(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` with a staging path, then move the completed output to `path`.

    Nothing is deleted: any previous version is moved to the hidden sibling folder `_superseded`.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    version = uuid.uuid4().hex
    write(f"{folder.path}/.{version}")
    if folder.exists(name):
        folder.publish(name, f"_superseded/{name}-{version}")
    folder.publish(f".{version}", name)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to `path`, backing up any previous version, and read it back."""
    replace_with_backup(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_rows(df: DataFrame, path: str, column: str, key: str) -> DataFrame:
    """Append rows whose `key` is not in the affected `column` partitions; return the full table."""
    spark = df.sparkSession

    def read_table() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    new_df = df
    if list_partitions(spark, path, column):
        partition_values = [row[0] for row in df.select(column).distinct().collect()]
        new_df = df.join(
            read_table().filter(col(column).isin(partition_values)).select(key),
            key,
            "anti",
        )
    new_df.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(
        path
    )
    return read_table()


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether the batch has already been written to the feed."""
    return Folder(spark, path).exists(f"batch_id={batch_id}")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a feed as partition `batch_id`, skipping it if it already exists.

    The batch is staged in a hidden directory first, so readers never see a partial write.
    """
    if not has_batch(df.sparkSession, path, batch_id):
        staging_dir = f".{uuid.uuid4().hex}"
        df.write.parquet(f"{path}/{staging_dir}")
        Folder(df.sparkSession, path).publish(staging_dir, f"batch_id={batch_id}")


def read_feed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of a feed, or return an empty DataFrame if it does not exist."""
    empty_df = create_literal_table(spark, [], schema)
    if not Folder(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
