"""Detect benchmark items that have leaked into documents.

Sliding windows of roughly the item length are fingerprinted with 64-bit SimHash. Multi-index
hashing (Norouzi, Punjani and Fleet, 2012) finds all item fingerprints within a Hamming radius of
each window, and the candidates are verified by exact weighted shingle similarity.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from footfall.llm.arrays import (
    slice_by_cost,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    counts_to_row_indices,
    slice_texts,
)
from footfall.llm.corpus import (
    document_id,
    broadcast_with_worker_cache,
    sanitize_utf8,
    exclude_documents,
)
from footfall.llm.words import SHINGLE_WORDS, tokenize_alphanumeric, rolling_hashes

MIN_SIMILARITY = 0.75
HAMMING_RADIUS = 11
MAX_INDEX_ENTRIES = 1 << 25
CANDIDATE_BATCH_SIZE = 1 << 20

BLOCKS, BLOCK_BITS = 4, 16
MAX_WORD_WEIGHT = 8
MAX_WINDOW_WORDS = 2048

_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
    }
)
_LANE_LSB_MASK = np.uint64(0x0001_0001_0001_0001)


class WeightedWords(NamedTuple):
    """Word hashes and weights for a batch of texts, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def shingles(self, row: int, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of the text at `row`, in order."""
        word_slice = slice(self.bounds[row], self.bounds[row + 1])
        prefix_sums = counts_to_offsets(self.weights[word_slice])
        return (
            rolling_hashes(self.hashes[word_slice], shingle_words),
            prefix_sums[shingle_words:] - prefix_sums[:-shingle_words],
        )


def compute_weighted_words(texts: pa.Array) -> WeightedWords:
    """Tokenize `texts` into word hashes and weights.

    A word's weight is its byte length capped at `MAX_WORD_WEIGHT`, so short stop words count less.
    """
    words = tokenize_alphanumeric(texts)
    return WeightedWords(
        words.hashes(), np.minimum(words.lengths, MAX_WORD_WEIGHT), words.bounds
    )


def compute_simhashes(
    words: WeightedWords, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash, setting each bit by strict weighted majority of its words.

    Votes come from prefix sums, so the cost per window is independent of its length. Four bits are
    counted at once, in the 16-bit lanes of a 64-bit integer.
    """
    prefix_sums = counts_to_offsets(words.weights)
    weights = words.weights.astype(np.uint64)
    majority_bias = (0x7FFF - (prefix_sums[stops] - prefix_sums[starts]) // 2).astype(
        np.uint64
    )
    majority_bias *= _LANE_LSB_MASK
    fingerprints = np.zeros(len(starts), np.uint64)
    votes = np.zeros(len(prefix_sums), np.uint64)
    for bit in range(16):
        np.cumsum((words.hashes >> bit & _LANE_LSB_MASK) * weights, out=votes[1:])
        window_votes = votes.take(stops) - votes.take(starts)
        fingerprints |= (
            (window_votes + majority_bias) & _LANE_LSB_MASK << 15
        ) >> 15 - bit
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Matching fingerprints differ by at most `radius // BLOCKS` bits in at least one block. Each
    block is indexed under all values within that distance, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = build_block_flip_masks(radius)
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=1 << BLOCK_BITS)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts_to_offsets(counts), counts, postings))

    def near(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and stored fingerprint indices; pairs may repeat."""
        blocks = (
            fingerprints.view(np.uint16)
            .reshape(-1, BLOCKS)
            .T.astype(np.intp, order="C")
        )
        for keys, (offsets, counts, postings) in zip(blocks, self._tables):
            hit_indices = np.flatnonzero(counts.take(keys) > 0)
            keys = keys.take(hit_indices)
            hit_counts = counts.take(keys)
            for batch in slice_by_cost(hit_counts, CANDIDATE_BATCH_SIZE):
                query_indices = np.repeat(hit_indices[batch], hit_counts[batch])
                stored_indices = postings.take(
                    concat_ranges(offsets.take(keys[batch]), hit_counts[batch])
                )
                distances = np.bitwise_count(
                    fingerprints.take(query_indices) ^ self._prints.take(stored_indices)
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield query_indices[matches], stored_indices[matches]


def build_block_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius // BLOCKS` bits of a block."""
    masks = np.arange(1 << BLOCK_BITS).astype(np.uint16)
    return masks[np.bitwise_count(masks) <= radius // BLOCKS]


def choose_window_params(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Choose a sliding window length and stride for each item from its word count.

    Candidate lengths grow in steps of 25%. Each item uses the longest one for which a full window
    falls inside any copy of the item, regardless of alignment.
    """
    candidate_lengths = [1]
    while (next_length := math.ceil(candidate_lengths[-1] * 1.25)) <= MAX_WINDOW_WORDS:
        candidate_lengths.append(next_length)
    lengths = np.array(candidate_lengths)
    strides = np.maximum(np.array(candidate_lengths) // 5, 1)
    length_indices = (
        np.searchsorted(lengths + strides - 1, np.maximum(word_counts, 1), "right") - 1
    )
    return lengths[length_indices], strides[length_indices]


class _WindowIndex(NamedTuple):
    """Fingerprint index for one window length, with the source item of each fingerprint."""

    length: int
    stride: int
    index: HammingIndex
    items: np.ndarray


class BenchmarkIndex:
    """Index for finding benchmark items in texts.

    An item is indexed by its windows at every offset, so a verbatim copy is always at distance 0.
    """

    def __init__(
        self, item_ids: list[int], texts: list[str], radius: int, shingle_words: int
    ):
        self._ids, self._width = item_ids, shingle_words
        self._items = compute_weighted_words(pa.array(texts, pa.string()))
        self._counts = np.diff(self._items.bounds)
        self._rungs = []
        lengths, strides = choose_window_params(self._counts)
        lengths[self._counts < shingle_words] = 0
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = self._counts[item_indices] - length + 1
            starts = concat_ranges(self._items.bounds[item_indices], window_counts)
            index = HammingIndex(
                compute_simhashes(self._items, starts, starts + length), radius
            )
            self._rungs.append(
                _WindowIndex(
                    length,
                    strides[item_indices[0]],
                    index,
                    np.repeat(item_indices, window_counts),
                )
            )

    def leaks(self, texts: pa.Array, min_similarity: float) -> Iterator[tuple]:
        """Yield the row, item id, similarity, word offset and length of each verified leak."""
        words = compute_weighted_words(texts)
        candidates = zip(*np.divmod(self._candidates(words), len(self._ids)))
        for row, pairs in groupby(candidates, itemgetter(0)):
            shingled_text = ShingledText(words.shingles(row, self._width)[0])
            word_count = words.bounds[row + 1] - words.bounds[row]
            for _, item_index in pairs:
                similarity, first_word = shingled_text.best_window(
                    *self._items.shingles(item_index, self._width)
                )
                if similarity >= min_similarity:
                    length = min(self._counts[item_index], word_count - first_word)
                    yield row, self._ids[item_index], similarity, first_word, length

    def _candidates(self, words: WeightedWords) -> np.ndarray:
        """Return distinct (text, item) pairs within the Hamming radius, encoded as integers."""
        pairs = [np.empty(0, dtype=np.int64)]
        if not self._rungs:
            return pairs[0]
        windows = [
            _build_sliding_windows(words.bounds, subindex.length, subindex.stride)
            for subindex in self._rungs
        ]
        _, starts, stops = map(np.concatenate, zip(*windows))
        split_offsets = counts_to_offsets([len(rows) for rows, _, _ in windows])[1:-1]
        fingerprints_by_length = np.split(
            compute_simhashes(words, starts, stops), split_offsets
        )
        for (rows, _, _), fingerprints, subindex in zip(
            windows, fingerprints_by_length, self._rungs
        ):
            for query_indices, stored_indices in subindex.index.near(fingerprints):
                pairs.append(
                    np.unique(
                        rows[query_indices] * len(self._ids)
                        + subindex.items[stored_indices]
                    )
                )
        return np.unique(np.concatenate(pairs))


def _build_sliding_windows(
    offsets: np.ndarray, length: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and stops of windows covering all texts; a short text gets one."""
    last_starts = np.maximum(np.diff(offsets) - length, 0)
    window_counts = -(-last_starts // stride) + 1
    rows = counts_to_row_indices(window_counts)
    starts = offsets[rows] + np.minimum(
        concat_ranges(0, window_counts) * stride, last_starts[rows]
    )
    return rows, starts, np.minimum(starts + length, offsets[rows + 1])


class ShingledText:
    """A text's shingles, sorted once so that verifying an item visits only the shared shingles."""

    def __init__(self, shingles: np.ndarray):
        self._places = np.argsort(shingles, kind="stable")
        self._ordered = shingles[self._places]

    def best_window(
        self, item_shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[float, int]:
        """Return the highest weighted containment in any item-sized window and its earliest start.

        Each shingle counts once per window: an occurrence contributes only to windows that do not
        also contain the previous occurrence.
        """
        unique_shingles, first_indices = np.unique(item_shingles, return_index=True)
        starts = np.searchsorted(self._ordered, unique_shingles)
        counts = np.searchsorted(self._ordered, unique_shingles, "right") - starts
        if not counts.any():
            return 0.0, 0
        positions = self._places[concat_ranges(starts, counts)]
        shingle_indices = counts_to_row_indices(counts)
        previous_positions = np.where(
            is_run_start(shingle_indices), -1, np.roll(positions, 1)
        )
        interval_starts = (
            np.maximum(previous_positions, positions - len(item_shingles)) + 1
        )
        endpoints, endpoint_indices = np.unique(
            np.append(interval_starts, positions + 1), return_inverse=True
        )
        match_weights = weights[first_indices[shingle_indices]]
        window_weights = np.cumsum(
            np.bincount(endpoint_indices, np.append(match_weights, -match_weights))
        )
        return float(window_weights.max() / weights[first_indices].sum()), int(
            endpoints[window_weights.argmax()]
        )


def _count_index_entries(items_df: DataFrame, radius: int) -> int:
    """Estimate the index size: one entry per fingerprint posting plus one per byte of text."""
    postings_per_fingerprint = BLOCKS * len(build_block_flip_masks(radius))

    @arrow_udf("bigint")
    def count_fingerprints(texts: pa.Array) -> pa.Array:
        word_counts = np.diff(tokenize_alphanumeric(texts).bounds)
        return pa.array(word_counts - choose_window_params(word_counts)[0] + 1)

    entry_count = count_fingerprints("text") * postings_per_fingerprint + octet_length(
        "text"
    )
    return (
        items_df.select(entry_count.alias("entries")).agg(F.sum("entries")).first()[0]
        or 0
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    `similarity` is the weighted fraction of the item's distinct shingles in the best-matching
    passage of the item's length. The earliest such passage starts at the zero-based `first_word`
    and spans `n_words`. Case and punctuation are ignored. Verbatim copies are always detected,
    regardless of position or document length. Edited copies are detected only if a window's
    fingerprint is within Hamming distance `radius`.

    Null and empty texts never match. Items shorter than one shingle are skipped to avoid false
    positives. Benchmark items are deduplicated. If either table is empty, so is the result.

    Documents are not shuffled. The benchmark is hash-partitioned into shards, each with an index of
    about `index_entries` four-byte entries. Each shard is broadcast and requires one scan of the
    documents. A radius of 7 needs an eighth of the entries and comparisons of radius 11, and suits
    large benchmarks.
    """
    if not 0 < min_similarity <= 1 or radius < 0:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and radius not negative"
        )
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8().alias("text")
    ).distinct()
    num_shards = math.ceil(_count_index_entries(items_df, radius) / index_entries) or 1
    texts_df = documents.select(document_id(), sanitize_utf8().alias("text"))

    def find_shard_leaks(shard_id: int) -> DataFrame:
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        get_index = broadcast_with_worker_cache(
            documents.sparkSession,
            BenchmarkIndex,
            *shard_items.to_pydict().values(),
            radius,
            shingle_words,
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_texts(batch["text"]):
                    doc_ids = batch["doc_id"][row_slice].to_pylist()
                    matches = get_index().leaks(
                        batch["text"][row_slice], min_similarity
                    )
                    if leaks := [(doc_ids[row], *leak) for row, *leak in matches]:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(leaks, _LEAK_ARROW_TYPE)
                        )

        return texts_df.mapInArrow(scan_partition, _LEAK_SCHEMA)

    return reduce(DataFrame.union, map(find_shard_leaks, range(num_shards)))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a benchmark item, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, **options))
