"""Spark session setup, shared scratch storage, and caching and checkpointing helpers."""

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Default session config, applied unless already set by the cluster or on the command line.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "footfall",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session in local mode if `local_cores` is set, else on the spark-submit master."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single micro-batch uses more generated classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "1m")
            .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
            # On a local disk the default file manager spawns several processes for every rename.
            .config(
                "spark.sql.streaming.checkpointFileManagerClass",
                _CHECKPOINT_FILE_MANAGER_CLASS,
            )
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in _get_missing_settings(spark, SESSION_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already set."""
    missing = _get_missing_settings(spark, settings)
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return os.path.join(tempfile.gettempdir(), "footfall")
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return `chosen` if set, else a unique path in the shared folder prefixed with `label`."""
    return (
        chosen or f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def shared(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier to `rows` so that branches of a query can reuse one shuffle.

    Spark reuses a shuffle only between identical plans. Passing the rows through a generator
    blocks each branch's predicate pushdown and column pruning from altering the common subplan.
    """
    return rows.select(inline(array(struct("*"))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with fallback_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` to `spark` and its config, as a streaming query's own session disables AQE."""
    if rows.sparkSession is spark:
        return rows
    null_exprs = [f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in rows.dtypes]
    return spark.range(0).selectExpr(*null_exprs).limit(0).union(rows)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameter rows that can be read without a Python worker."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(inline(records))
    return df if rows else df.limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(make_inheritable(step)) for step in steps]
    return [future.result() for future in futures]
