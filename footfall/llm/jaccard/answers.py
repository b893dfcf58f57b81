"""Exact intersection sizes between two packs, computed incrementally from their anchors."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from footfall.llm.arrays import find, counts_to_row_indices
from footfall.llm.jaccard.packs import Pack

COLUMN_BATCH_SIZE = 4096


def compute_intersection_sizes(left: Pack, right: Pack) -> np.ndarray:
    """Return the intersection size of each set in `left` with each set in `right`.

    Only the two anchors are intersected directly. The right pack's deltas then give the left
    anchor's overlaps, which each other left set adjusts for the tokens it adds or removes.
    """
    left_indices, right_indices = find(right.vocabulary, left.vocabulary)
    in_left_anchor = left.in_anchor[left_indices]
    in_right_anchor = right.in_anchor[right_indices]
    anchor_overlaps = np.count_nonzero(
        in_left_anchor & in_right_anchor
    ) + _compute_overlap_deltas(right, right_indices[in_left_anchor])
    overlaps = (
        anchor_overlaps
        + _compute_overlap_deltas(left, left_indices[in_right_anchor])[:, None]
    )

    changed_by_both = np.flatnonzero(
        _is_changed(left)[left_indices] & _is_changed(right)[right_indices]
    )
    for start in range(0, len(changed_by_both), COLUMN_BATCH_SIZE):
        batch = changed_by_both[start : start + COLUMN_BATCH_SIZE]
        cross_terms = (
            _build_change_matrix(left, left_indices[batch])
            @ _build_change_matrix(right, right_indices[batch]).T
        )
        overlaps += cross_terms.astype(np.int32)
    return overlaps


def linked_pairs(
    left: Pack, right: Pack, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each matching pair once: lower set id, higher set id, intersection and union sizes.

    A set is paired with itself if it represents multiple documents that match each other.
    """
    overlaps = compute_intersection_sizes(left, right)
    is_match = _meets_threshold(overlaps, left, right, threshold)
    if left is right:
        is_match = np.triu(is_match, 1) | np.diag(
            is_match.diagonal() & (left.copies > 1)
        )
    rows, columns = np.nonzero(is_match)
    pair_ids = left.set_ids[rows], right.set_ids[columns]
    union_sizes = left.sizes[rows] + right.sizes[columns] - overlaps[is_match]
    return np.minimum(*pair_ids), np.maximum(*pair_ids), overlaps[is_match], union_sizes


def link_summary(
    left: Pack, right: Pack, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return one row per matched set: its id, its match count and the lowest id in its component.

    Matches are counted in documents. The rows preserve the connected components of the match graph.
    """
    is_match = _meets_threshold(
        compute_intersection_sizes(left, right), left, right, threshold
    )
    match_counts = np.einsum("ij,j->i", is_match, right.copies)
    if left is right:
        match_counts -= is_match.diagonal()
        np.fill_diagonal(is_match, True)
    else:
        match_counts = np.concatenate(
            [match_counts, np.einsum("ij,i->j", is_match, left.copies)]
        )

    set_ids = np.concatenate([left.set_ids, right.set_ids])
    component_ids = set_ids.copy()
    for component in _find_connected_components(is_match):
        component_ids[component] = set_ids[component].min()
    matched = np.flatnonzero(match_counts)
    return set_ids[matched], match_counts[matched], component_ids[matched]


def _meets_threshold(
    overlaps: np.ndarray, left: Pack, right: Pack, threshold: Fraction
):
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        overlaps * np.int64(numerator + denominator)
        >= numerator * left.sizes[:, None] + numerator * right.sizes
    )


def _change_signs(pack: Pack) -> np.ndarray:
    """Return -1 for each change that removes an anchor token and 1 for each that adds a token."""
    return np.where(pack.in_anchor[pack.changes], -1, 1)


def _is_changed(pack: Pack) -> np.ndarray:
    return np.bincount(pack.changes, minlength=len(pack.vocabulary)) > 0


def _compute_overlap_deltas(pack: Pack, vocab_indices: np.ndarray) -> np.ndarray:
    """Return each set's overlap with the tokens at the sorted `vocab_indices`, minus the anchor's."""
    change_indices, _ = find(vocab_indices, pack.changes)
    set_indices = counts_to_row_indices(pack.change_counts)[change_indices]
    return np.bincount(
        set_indices, _change_signs(pack)[change_indices], len(pack.set_ids)
    ).astype(np.int32)


def _build_change_matrix(pack: Pack, vocab_indices: np.ndarray) -> np.ndarray:
    """Build a set-by-token matrix of change signs for the tokens at the sorted `vocab_indices`."""
    change_indices, columns = find(vocab_indices, pack.changes)
    matrix = np.zeros((len(pack.set_ids), len(vocab_indices)), dtype=np.float32)
    matrix[counts_to_row_indices(pack.change_counts)[change_indices], columns] = (
        _change_signs(pack)[change_indices]
    )
    return matrix


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each component of a bipartite adjacency matrix as a mask over its rows, then columns."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros_like(unvisited)
        columns = np.zeros(adjacency.shape[1], dtype=bool)
        frontier_rows = np.arange(len(rows)) == unvisited.argmax()
        while frontier_rows.any():
            rows |= frontier_rows
            frontier_columns = adjacency[frontier_rows].any(axis=0) & ~columns
            columns |= frontier_columns
            frontier_rows = (adjacency & frontier_columns).any(axis=1) & ~rows
        unvisited &= ~rows
        yield np.concatenate([rows, columns])
