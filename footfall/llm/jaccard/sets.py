"""Per-document shingle sets, filtered to shared shingles and sorted by document frequency."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from footfall.llm.arrays import (
    counts_to_offsets,
    find,
    flatten_list_array,
    is_run_start,
    slice_texts,
    to_list_array,
)
from footfall.llm.corpus import document_id, sanitize_utf8, repartition_by_part
from footfall.llm.words import shingles, tokenize_whitespace

BLOCK_BYTES = 8 << 20

_COUNT_SCHEMA = "block int, bucket int, cells array<int>, counts array<int>"
_SET_SCHEMA = (
    "doc_id bigint, size int, digest binary, family bigint, tokens array<bigint>"
)
_SET_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int32(),
        "digest": pa.binary(),
        "family": pa.int64(),
        "tokens": pa.list_(pa.int64()),
    }
)


def build_ordered_shingle_sets(
    documents: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Return each document's set `size`, plus these fields if it shares enough shingles to match.

    - `tokens`: the shingles that also occur in other documents, rarest first. Within a block, this
      is populated only for the first document with each digest.
    - `digest`: a hash of the size and tokens; documents that share it are equivalent for the join.
    - `family`: a locality-sensitive key, a token that highly similar sets are likely to select too.

    Documents are hash-partitioned into blocks of about `BLOCK_BYTES`. Each block shuffles a
    four-byte key and a partial count per distinct shingle to an aggregation bucket, which returns
    the totals of shared shingles. So even a shingle in every document adds only one entry per block.
    """
    texts = documents.select(document_id(), sanitize_utf8().alias("text")).dropna(
        subset="doc_id"
    )
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / BLOCK_BYTES),
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    def count_tokens(block: pa.Table) -> pa.Table:
        return _count_block_tokens(block, shingle_size, num_partitions)

    def sort_tokens(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _sort_block_tokens(
            block, totals, threshold, shingle_size, num_partitions
        )

    def repartition_and_group(df: DataFrame, partition_column: str) -> GroupedData:
        return repartition_by_part(df, partition_column, num_partitions).groupBy(
            partition_column
        )

    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    )
    partial_counts = repartition_and_group(blocks, "block").applyInArrow(
        count_tokens, _COUNT_SCHEMA
    )
    totals = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNT_SCHEMA
    )
    return (
        repartition_and_group(blocks, "block")
        .cogroup(repartition_and_group(totals, "block"))
        .applyInArrow(sort_tokens, _SET_SCHEMA)
    )


def _iter_shingle_sets(
    block: pa.Table, shingle_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield row slices of a block, each with the tokens and offsets of its documents' sorted sets."""
    for rows in slice_texts(block["text"]):
        tokens, offsets = shingles(
            tokenize_whitespace(block["text"][rows]), shingle_size
        )
        for start, stop in zip(offsets, offsets[1:]):
            tokens[start:stop].sort()
        is_distinct = is_run_start(tokens)
        is_distinct[offsets[offsets < len(tokens)]] = True
        yield rows, tokens[is_distinct], counts_to_offsets(is_distinct)[offsets]


def _compute_counter_keys(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map tokens to counter keys, with the bucket in the high 32 bits and its cell in the low 32.

    Key collisions overestimate token frequencies but never change the join results.
    """
    return (tokens // np.uint64((1 << 32) // num_buckets + 1)).view(np.int64)


def _count_block_tokens(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    token_keys = np.concatenate(
        [
            _compute_counter_keys(tokens, num_buckets)
            for _, tokens, _ in _iter_shingle_sets(block, shingle_size)
        ]
    )
    counter_keys, counts = np.unique(token_keys, return_counts=True)
    starts = np.flatnonzero(is_run_start(counter_keys >> 32))
    offsets = np.append(starts, len(counter_keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "bucket": (counter_keys[starts] >> 32).astype(np.int32),
            "cells": to_list_array(counter_keys.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Replace partial counts with corpus-wide totals and drop cells seen in only one document."""
    cells, offsets = flatten_list_array(bucket["cells"])
    _, cell_indices = np.unique(cells, return_inverse=True)
    totals = np.bincount(cell_indices, flatten_list_array(bucket["counts"])[0])[
        cell_indices
    ]
    totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
    is_shared = totals > 1
    offsets = counts_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"],
            "cells": to_list_array(cells[is_shared], offsets),
            "counts": to_list_array(totals[is_shared], offsets),
        }
    )


def _sort_block_tokens(
    block: pa.Table,
    totals: pa.Table,
    threshold: Fraction,
    shingle_size: int,
    num_buckets: int,
) -> pa.Table:
    totals = totals.sort_by("bucket")
    cells, offsets = flatten_list_array(totals["cells"])
    bucket_ids = np.repeat(
        totals["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    counter_keys = bucket_ids << 32 | cells.view(np.uint32)
    counts = flatten_list_array(totals["counts"])[0]

    sets, seen_digests = [], set()
    for rows, tokens, offsets in _iter_shingle_sets(block, shingle_size):
        shared_indices, counter_indices = find(
            counter_keys, _compute_counter_keys(tokens, num_buckets)
        )
        tokens = tokens[shared_indices].view(np.int64)
        frequencies = counts[counter_indices]
        shared_offsets = np.searchsorted(shared_indices, offsets).tolist()
        doc_ids = block["doc_id"][rows].to_pylist()
        sizes = np.diff(offsets).tolist()
        for doc_id, size, start, stop in zip(
            doc_ids, sizes, shared_offsets, shared_offsets[1:]
        ):
            row = {"doc_id": doc_id, "size": size}
            if size and stop - start >= threshold * size:
                doc_tokens = tokens[start:stop]
                row["digest"] = hashlib.blake2b(
                    doc_tokens, digest_size=16, salt=size.to_bytes(8)
                ).digest()
                if row["digest"] not in seen_digests:
                    seen_digests.add(row["digest"])
                    row["tokens"], row["family"] = _sort_by_frequency(
                        doc_tokens, frequencies[start:stop]
                    )
            sets.append(row)
    return pa.Table.from_pylist(sets, _SET_ARROW_SCHEMA)


def _sort_by_frequency(
    tokens: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, int]:
    """Reorder sorted tokens by ascending frequency and pick the smallest with near-median frequency.

    Much rarer tokens come from edits, and much more frequent ones from boilerplate.
    """
    order = np.argsort(frequencies, kind="stable")
    median = float(frequencies[order[len(order) // 2]])
    return (
        tokens[order],
        tokens[(frequencies >= median / 2) & (frequencies <= median * 2)].min(),
    )
