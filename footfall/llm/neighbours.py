"""Approximate nearest neighbour search using one vantage-point tree per shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from footfall.llm.arrays import flatten_list_array
from footfall.llm.corpus import repartition_by_part
from footfall.llm.vantage_tree import LEAF_SIZE, TreeSearch, VantageTree, build_tree
from footfall.operators.ranking import get_top_n_per_group
from footfall.runtime import materialize

NUM_NEIGHBOURS = 10
RELAXATION = 2.0
SHARD_VALUES = 1 << 22
MIN_SHARDS = 8
QUERY_BLOCK_VALUES = 1 << 22
QUERY_BATCH_SIZE = 8192


def build_index(
    vectors: DataFrame, shard_values: int = SHARD_VALUES, leaf_vectors: int = LEAF_SIZE
) -> DataFrame:
    """Index `vectors` (`vec_id`, `embedding`). The result has one row per shard and can be saved.

    Shards are hash-partitioned by id and hold up to about `shard_values` vector elements, so
    identical vectors cannot cause skew. Rows with a null id are skipped, as are vectors that are
    null, empty or zero, or that contain a null or non-finite value.
    """
    if leaf_vectors < 2:
        raise ValueError("leaf_vectors must be at least 2")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        tree = build_tree(*_to_ids_and_matrix(shard), leaf_vectors)
        arrays = {name: [values.ravel()] for name, values in tree._asdict().items()}
        return pa.table(
            {"length": shard["length"][:1], "shard": shard["shard"][:1], **arrays}
        )

    shards, shard_count = _partition_vectors(vectors, "shard", shard_values, MIN_SHARDS)
    shards = repartition_by_part(shards, "shard", shard_count)
    schema = (
        "length int, shard int, ids array<bigint>, vectors array<double>, "
        "vantages array<double>, radii array<double>"
    )
    return materialize(
        shards.groupBy("length", "shard").applyInArrow(build_shard_index, schema)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = NUM_NEIGHBOURS,
    relaxation: float = RELAXATION,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each of `queries` (`vec_id`, `embedding`).

    Returns `query_id`, a 1-based `rank`, `vec_id`, and the exact Euclidean distance as `score`.
    Ties go to the smaller id. A larger `relaxation` prunes more and may miss neighbours; a value of
    1 gives an exact search.

    Candidates are all vectors of the query's dimension, excluding those with the query's id. If
    there are fewer than `count`, all are returned. Queries that `build_index` would skip produce no
    rows. Queries are deduplicated, but duplicate indexed vectors can each be a neighbour.

    Each task searches one shard for one query block of about `block_values` vector elements.
    """
    if relaxation < 1 or count < 1:
        raise ValueError("relaxation and count must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(block) if len(shard) else 0, QUERY_BATCH_SIZE):
            query_batch = _to_ids_and_matrix(block.slice(start, QUERY_BATCH_SIZE))
            results.append(
                TreeSearch(_tree(shard), *query_batch, count, relaxation).neighbours()
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    blocks, block_count = _partition_vectors(
        queries.select("vec_id", "embedding"), "block", block_values
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    trees = index.withColumn("block", explode(sequence(lit(0), lit(block_count - 1))))
    blocks = blocks.distinct().withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard)))
    )
    group_keys = ["length", "shard", "block"]
    candidates = (
        trees.groupBy(group_keys)
        .cogroup(blocks.groupBy(group_keys))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    nearest = get_top_n_per_group(
        candidates, ["query_id"], ["score", "vec_id"], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours in `retrieved`, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    recall = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .fillna(0, "hit")
        .agg(avg("hit"))
    )
    return recall.fillna(1.0).first()[0]


def _partition_vectors(
    vectors: DataFrame,
    partition_col: str,
    values_per_partition: int,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Assign valid vectors to hash partitions of about `values_per_partition` elements.

    Returns the vectors with `length` and `partition_col` added, and the number of partitions.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    ).select(col("vec_id").cast("long"), "embedding", size("embedding").alias("length"))
    partition_count = max(
        math.ceil(
            (valid_vectors.agg(F.sum("length")).first()[0] or 0) / values_per_partition
        ),
        min_partitions,
    )
    return (
        valid_vectors.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(partition_count)).cast("int")
        ),
        partition_count,
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = flatten_list_array(table["embedding"])[0].astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _tree(shard: pa.Table) -> VantageTree:
    ids, vectors, vantages, radii = (
        flatten_list_array(shard[name])[0] for name in VantageTree._fields
    )
    return VantageTree(
        ids, vectors.reshape(len(ids), -1), vantages.reshape(len(radii), -1), radii
    )
