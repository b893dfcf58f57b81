"""An inverted index of prefix tokens, scanned in blocks with positional filtering."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.llm.arrays import slice_by_cost, is_run_start, concat_ranges
from footfall.llm.corpus import repartition_by_part
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

LIST_SLICE = 2048
BUCKET_ENTRIES = 1 << 18
PAIR_BATCH_SIZE = 1 << 20


def find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct pack pairs, `left_id` < `right_id`, that may contain matching sets.

    To limit skew, a posting list longer than `LIST_SLICE` is hash-partitioned into slices, and each
    pair of slices forms its own list, so no task holds all the entries of a frequent token.
    """
    slice_counts = entries.groupBy("token").agg(
        ceil(count("*") / LIST_SLICE).alias("slices")
    )
    skewed_tokens = materialize(slice_counts.filter(col("slices") > 1))
    sliced_entries = join_lookup(entries, skewed_tokens, "token", "left").fillna(
        1, "slices"
    )
    sliced_entries = sliced_entries.select(
        "*",
        pmod(xxhash64("pack_id"), col("slices")).alias("own"),
        explode(sequence(lit(0), col("slices") - 1)).alias("other"),
    )
    list_key = xxhash64("token", least("own", "other"), greatest("own", "other"))
    num_buckets = max(
        math.ceil(sliced_entries.count() / BUCKET_ENTRIES),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    bucket = pmod(list_key, lit(num_buckets)).cast("int").alias("bucket")
    postings = sliced_entries.select(
        bucket, list_key.alias("list"), "size", "reach", "pack_id"
    )
    return (
        repartition_by_part(postings, "bucket", num_buckets)
        .groupBy("bucket")
        .applyInArrow(_scan_bucket, "left_id bigint, right_id bigint")
        .distinct()
    )


def _scan_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = pa.Table.from_batches(batches)
    list_ids, sizes, max_match_sizes = (
        entries[name].to_numpy() for name in ("list", "size", "reach")
    )
    pack_ids, pack_indices = np.unique(
        entries["pack_id"].to_numpy(), return_inverse=True
    )
    for probes, candidates in scan_posting_lists(list_ids, sizes, max_match_sizes):
        low = np.minimum(pack_indices[probes], pack_indices[candidates])
        high = np.maximum(pack_indices[probes], pack_indices[candidates])
        pair_keys = np.sort((low * len(pack_ids) + high)[low != high])
        left, right = np.divmod(pair_keys[is_run_start(pair_keys)], len(pack_ids))
        yield pa.record_batch({"left_id": pack_ids[left], "right_id": pack_ids[right]})


def scan_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-list entry pairs whose sizes are within each other's maximum match size.

    Each list is split into blocks by set size, and each block is sorted by token position, that is,
    by descending maximum match size. An entry probes the blocks up to its own size. In each block
    it stops at the first entry that fails the positional filter and skips the rest.
    """
    order = np.lexsort((-max_match_sizes, sizes, list_ids))
    sizes = sizes[order]
    max_match_sizes = max_match_sizes[order]
    list_keys = np.cumsum(is_run_start(list_ids[order])) << 32
    is_block_start = is_run_start(list_keys + sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_keys + sizes)[block_starts]
    entry_keys = ((np.cumsum(is_block_start) - 1) << 40) - max_match_sizes

    first_blocks = np.searchsorted(block_keys, list_keys)
    end_blocks = np.searchsorted(
        block_keys, list_keys + np.minimum(sizes, max_match_sizes), "right"
    )
    block_counts = end_blocks - first_blocks
    max_candidates = (
        np.append(block_starts, len(order))[end_blocks] - block_starts[first_blocks]
    )
    for batch in slice_by_cost(max_candidates, PAIR_BATCH_SIZE):
        probes = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        stops = np.searchsorted(entry_keys, (blocks << 40) - sizes[probes], "right")
        candidate_counts = stops - block_starts[blocks]
        yield order[np.repeat(probes, candidate_counts)], order[
            concat_ranges(block_starts[blocks], candidate_counts)
        ]
