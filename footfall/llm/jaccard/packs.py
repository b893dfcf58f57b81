"""Packs: size-bounded groups of highly similar sets, delta-encoded against an anchor set."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    counts_to_offsets,
    iter_list_rows,
    is_run_start,
    concat_ranges,
)

PACK_SETS = 1024
MAX_PACK_TOKENS = 1 << 20

_PACK_SCHEMA = (
    "pack_id bigint, "
    "pack struct<set_ids: array<bigint>, copies: array<bigint>, sizes: array<bigint>, "
    "vocabulary: array<bigint>, in_anchor: array<boolean>, changes: array<int>, "
    "change_counts: array<int>>, "
    "entries struct<token: array<bigint>, size: array<bigint>, reach: array<bigint>>"
)


class Pack(NamedTuple):
    """A group of delta-encoded sets, each representing `copies` documents.

    `vocabulary` holds all their tokens, sorted, and `in_anchor` marks the anchor's. `changes` holds
    the vocabulary indices where sets differ from the anchor, with `change_counts` entries per set.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    in_anchor: np.ndarray
    changes: np.ndarray
    change_counts: np.ndarray


class _TokenSet(NamedTuple):
    family: int
    set_id: int
    copies: int
    size: int
    tokens: np.ndarray


def pack_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group distinct sets into packs, returning `pack_id`, the `pack` and its index `entries`.

    Range partitioning co-locates each family while spreading large ones across tasks. The
    assignment of sets to packs affects only performance, never the results.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PACK_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_tokens = [], 0
        for family_sets in _group_by_family(batches):
            for members, pack in _split_into_packs(family_sets):
                entries = _build_prefix_entries(members, threshold)
                rows.append(
                    {"pack_id": members[0].set_id, "pack": pack, "entries": entries}
                )
                buffered_tokens += len(pack.vocabulary) + len(pack.changes)
            if buffered_tokens > MAX_PACK_TOKENS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sort_keys = ["family", "size", "set_id"]
    sorted_sets = (
        sets.select(*_TokenSet._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_sets.mapInArrow(pack_partition, _PACK_SCHEMA)


def index_entries(packs: DataFrame) -> DataFrame:
    """Return one row per pack and prefix token: `pack_id`, `token`, `size` and `reach`."""
    entry_arrays = packs.select("pack_id", "entries.*")
    return entry_arrays.select("pack_id", inline(arrays_zip("token", "size", "reach")))


def read_packs(column: pa.StructArray) -> Iterator[Pack]:
    """Deserialize the packs in an Arrow struct column."""
    return map(Pack, *(iter_list_rows(field) for field in column.flatten()))


def _group_by_family(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_TokenSet]]:
    """Group consecutive sets by family, splitting groups that would exceed the pack size limits."""
    group, num_tokens = [], 0
    for batch in batches:
        scalar_columns = [column.to_pylist() for column in batch.columns[:-1]]
        for member in map(_TokenSet, *scalar_columns, iter_list_rows(batch["tokens"])):
            num_tokens += len(member.tokens)
            is_full = len(group) == PACK_SETS or num_tokens > MAX_PACK_TOKENS
            if group and (is_full or member.family != group[0].family):
                yield group
                group, num_tokens = [], len(member.tokens)
            group.append(member)
    if group:
        yield group


def _split_into_packs(
    family_sets: list[_TokenSet],
) -> Iterator[tuple[list[_TokenSet], Pack]]:
    """Greedily cluster similar sets, anchoring each pack on the most representative unassigned set."""
    lengths = np.array([len(member.tokens) for member in family_sets])
    offsets = counts_to_offsets(lengths)
    vocabulary, vocab_indices, frequencies = np.unique(
        np.concatenate([member.tokens for member in family_sets]),
        return_inverse=True,
        return_counts=True,
    )
    anchor_scores = np.add.reduceat(
        2 * frequencies[vocab_indices] - len(family_sets), offsets[:-1]
    )
    unassigned = np.ones(len(family_sets), dtype=bool)
    for anchor in np.argsort(-anchor_scores, kind="stable"):
        if unassigned[anchor]:
            in_anchor = np.zeros(len(vocabulary), dtype=bool)
            in_anchor[vocab_indices[offsets[anchor] : offsets[anchor + 1]]] = True
            overlaps = np.add.reduceat(
                in_anchor[vocab_indices], offsets[:-1], dtype=np.int64
            )
            is_member = unassigned & (3 * overlaps >= lengths + lengths[anchor])
            unassigned &= ~is_member
            members = [family_sets[index] for index in np.flatnonzero(is_member)]
            yield members, _build_pack(members, family_sets[anchor])


def _build_pack(members: list[_TokenSet], anchor: _TokenSet) -> Pack:
    deltas = [
        np.setxor1d(member.tokens, anchor.tokens, assume_unique=True)
        for member in members
    ]
    tokens = np.concatenate([anchor.tokens, *deltas])
    vocabulary, vocab_indices = np.unique(tokens, return_inverse=True)
    in_anchor = np.zeros(len(vocabulary), dtype=bool)
    in_anchor[vocab_indices[: len(anchor.tokens)]] = True
    return Pack(
        set_ids=np.array([member.set_id for member in members]),
        copies=np.array([member.copies for member in members]),
        sizes=np.array([member.size for member in members]),
        vocabulary=vocabulary,
        in_anchor=in_anchor,
        changes=vocab_indices[len(anchor.tokens) :].astype(np.int32),
        change_counts=np.array([len(delta) for delta in deltas], dtype=np.int32),
    )


def _build_prefix_entries(
    members: list[_TokenSet], threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the members' distinct prefix tokens, each with its minimum `size` and maximum `reach`.

    Two matching sets must share a prefix token. If that is their first common token, their overlap
    is at most the number of tokens from that position on. `reach` expresses this bound as the
    maximum size of a matching set.
    """
    sizes = np.array([member.size for member in members])
    lengths = np.array([len(member.tokens) for member in members])
    prefix_lengths = (
        lengths - [math.ceil(threshold * member.size) for member in members] + 1
    )
    tokens = np.concatenate(
        [member.tokens[:length] for member, length in zip(members, prefix_lengths)]
    )
    suffix_lengths = np.repeat(lengths, prefix_lengths) - concat_ranges(
        0, prefix_lengths
    )
    sizes = np.repeat(sizes, prefix_lengths)
    max_match_sizes = (
        suffix_lengths
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes
    )

    order = np.argsort(tokens)
    starts = np.flatnonzero(is_run_start(tokens[order]))
    return (
        tokens[order[starts]],
        np.minimum.reduceat(sizes[order], starts),
        np.maximum.reduceat(max_match_sizes[order], starts),
    )
