"""Support counting for sequential patterns: ordered subsequences with gaps allowed."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIXES_PER_BATCH = 1000


def count_extensions(
    sequences: DataFrame, prefixes: Sequence[Sequence[int]]
) -> DataFrame:
    """Return each one-item prefix extension as a `pattern`, with its `count` of matching sequences.

    `sequences` has a single column of id arrays without nulls. All `prefixes` must have the same
    length. Sequences are scanned in batches within their partitions and only counts are shuffled,
    so no task has to hold all the sequences that share a prefix.
    """

    def count_batch(seqs: pa.ListArray) -> Iterator[pa.RecordBatch]:
        items, codes = np.unique(seqs.flatten().to_numpy(), return_inverse=True)
        lengths = seqs.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        seq_ids = np.repeat(np.arange(len(seqs)), lengths)
        sort_idx = np.argsort(codes, kind="stable")
        sentinel = np.array([len(codes)])
        groups = np.split(sort_idx, np.cumsum(np.bincount(codes)))
        positions_by_item = {
            item: np.append(group, sentinel)
            for item, group in zip(items.tolist(), groups)
        }
        last_idx = sort_idx[
            np.diff(codes[sort_idx] * len(seqs) + seq_ids[sort_idx], append=-1) != 0
        ]
        last_codes = codes[last_idx]
        last_seq_ids = seq_ids[last_idx]

        def count_suffix_items(prefix: Sequence[int]) -> np.ndarray:
            """Count the sequences in which each item last occurs after the prefix's first match."""
            cursors = offsets
            for item in prefix:
                positions = positions_by_item.get(item, sentinel)
                # Without a match, the cursor moves past the end of its sequence, so nothing counts.
                cursors = (
                    positions.take(np.searchsorted(positions, cursors), mode="clip") + 1
                )
            return np.bincount(
                last_codes[last_idx >= cursors[last_seq_ids]], minlength=len(items)
            )

        for prefix_batch in batched(prefixes, PREFIXES_PER_BATCH):
            counts = np.array([count_suffix_items(prefix) for prefix in prefix_batch])
            prefix_idx, item_idx = counts.nonzero()
            patterns = np.column_stack(
                [np.array(prefix_batch, np.int64)[prefix_idx], items[item_idx]]
            )
            pattern_array = pa.array(patterns.tolist(), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"pattern": pattern_array, "count": counts[prefix_idx, item_idx]}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch.column(0))

    counts = sequences.mapInArrow(
        count_partition, "pattern array<bigint>, count bigint"
    )
    return counts.groupBy("pattern").agg(F.sum("count").alias("count"))
