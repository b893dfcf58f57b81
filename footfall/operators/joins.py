"""Skew-resistant equi-joins that distribute hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from footfall.runtime import materialize

BROADCAST_THRESHOLD_KEY = "spark.footfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
STORED_BYTES_MARGIN = 64

MAX_HOT_KEYS = 200
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_SAMPLED = 10
SALTS_PER_PARTITION = 8
MIN_STREAM_SALTS = 8
TILE_ROWS = 2000
MAX_CACHED_SAMPLES = 256

_hot_key_cache: dict[int, list[Row]] = {}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Measure `table` and tell whether it is within `spark.footfall.broadcastBytes`.

    Spark's own estimate will not do: it goes by compressed file sizes and overlooks exploded rows.
    Files far beyond the limit are not read just to confirm it, nor is a table that the caller has
    counted to be at most `known_bytes`. Nothing fits in a session without automatic broadcasts.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)))
    if threshold <= 0 or conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if known_bytes is not None:
        return known_bytes <= threshold
    if _get_input_file_bytes(df) > STORED_BYTES_MARGIN * threshold:
        return False
    return (
        df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0
    ) <= threshold


def _get_input_file_bytes(df: DataFrame) -> int:
    """Return the input file size if `df` only projects or deduplicates a file scan, otherwise 0."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Deduplicate", "SubqueryAlias"):
        plan = plan.child()
    is_file_scan = plan.nodeName() == "LogicalRelation" and df.inputFiles()
    return plan.relation().sizeInBytes() if is_file_scan else 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row as 8 bytes plus any variable-length payload."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType | BooleanType
    ):
        payload_bytes = 8 * array_size(value).cast("long")
    elif isinstance(data_type, ArrayType | MapType):
        payload_bytes = octet_length(to_json(value))
    else:
        payload_bytes = lit(0)
    return 8 + coalesce(payload_bytes, lit(0)).cast("long")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    costly_facts: bool = False,
    spread_by: str | None = None,
    known_bytes: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, using an inner, left, semi or anti join.

    Broadcasts the lookup if it is small enough, and otherwise falls back to `join_salted`. Set
    `costly_facts` if `facts` involves a shuffle, to materialize it before sampling and avoid
    computing it twice.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup, known_bytes):
        return facts.join(broadcast(lookup), keys, how)

    if costly_facts:
        facts = materialize(facts)
    return join_salted(facts, lookup, keys, how, spread_by, sample_from)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join to a `lookup` that grows with `facts`, without sizing or materializing it.

    Both sides are shuffled. Fact rows with hot keys are salted across many tasks, and the matching
    lookup rows are replicated for each salt. Hot keys are detected by sampling `facts`, or
    `sample_from` if that has the same keys and is cheaper to read. A missed hot key affects only
    performance.

    The salt is derived from the `spread_by` column, such as a row id. It defaults to the input
    partition id, which also separates identical rows. Both are deterministic across task retries.
    """
    num_salts = _get_salt_count(facts if sample_from is None else sample_from, keys)
    salt_source = F.hash(spread_by) if spread_by else spark_partition_id()
    salted_facts = facts.withColumn("_salt", pmod(salt_source, num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching `keys` that a sample of `df` shows are too skewed for one task."""
    return _get_salt_count(df, keys) > 1


def _get_salt_count(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key.

    A stream cannot be sampled, so all of its keys are salted. Each salt then replicates the whole
    lookup, and the square root of the shuffle partition count balances that cost against skew.
    """
    if facts.isStreaming:
        return lit(
            max(math.isqrt(shuffle_partitions(facts.sparkSession)), MIN_STREAM_SALTS)
        )
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    hot_key_counts = dict(_sample_hot_keys(facts.select(key_hash.alias("fingerprint"))))
    sample_size = hot_key_counts.pop(None, 0)
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    salt_counts = {
        key: math.ceil(total_salts * count / sample_size)
        for key, count in hot_key_counts.items()
    }
    salt_counts = {key: count for key, count in salt_counts.items() if count > 1}
    if not salt_counts:
        return lit(1)
    salt_count_map = create_map(
        *[lit(value) for entry in salt_counts.items() for value in entry]
    )
    return when(key_hash.isin(list(salt_counts)), salt_count_map[key_hash]).otherwise(1)


def _sample_hot_keys(key_hashes: DataFrame) -> list[Row]:
    """Return a sample's top key hash counts, and its size under the null key. Cached per plan."""
    plan_hash = key_hashes.semanticHash()
    if (hot_keys := _hot_key_cache.get(plan_hash)) is None:
        counts = (
            key_hashes.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)
            .rollup("fingerprint")
            .count()
        )
        counts = counts.filter(col("count") >= HOT_KEY_MIN_SAMPLED)
        hot_keys = counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
        if len(_hot_key_cache) >= MAX_CACHED_SAMPLES:
            _hot_key_cache.clear()
        _hot_key_cache[plan_hash] = hot_keys
    return hot_keys


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated DataFrames, with bounded work per join key.

    The cross product for a hot key is split into tiles of about `tile_rows` rows per side. Adaptive
    query execution cannot do this, because it detects skew in a join's input but not its output.
    Both inputs are read twice, so they should be cheap to read.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).unionByName(
        right.select(key, lit(False).alias("is_left"))
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        ceil(count_if("is_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("_columns"),
    )
    grid_sizes = materialize(grid_sizes.filter(col("_rows") * col("_columns") > 1))
    if grid_sizes.isEmpty():
        return left.join(right, key)

    def replicate_to_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        with_grid_size = join_lookup(df, grid_sizes, key, "left").fillna(
            1, ["_rows", "_columns"]
        )
        return with_grid_size.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(axis)).alias(axis),
            explode(sequence(lit(0), col(other_axis) - 1)).alias(other_axis),
        ).repartition(shuffle_partitions(df.sparkSession), key, "_rows", "_columns")

    joined = replicate_to_tiles(left, "_rows", "_columns").join(
        replicate_to_tiles(right, "_columns", "_rows"), [key, "_rows", "_columns"]
    )
    return joined.drop("_rows", "_columns")
