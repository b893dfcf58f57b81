"""NumPy and Arrow helpers for processing ragged arrays on executors.

A ragged array is stored as a flat array of values and an array of `offsets`: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given per-row value counts."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_keys`, and their positions in it."""
    positions = np.searchsorted(sorted_keys, values)
    if not len(sorted_keys):
        return positions[:0], positions[:0]
    match_indices = np.flatnonzero(sorted_keys.take(positions, mode="clip") == values)
    return match_indices, positions[match_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `max_cost`; a costlier row gets its own slice."""
    cumulative_costs = counts_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            np.searchsorted(
                cumulative_costs, cumulative_costs[start] + max_cost, "right"
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of `texts` small enough for derived arrays to fit in the CPU cache."""
    return slice_by_cost(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must be non-null."""
    texts = combine_chunks(texts).cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of non-null lists into values and offsets."""
    column = combine_chunks(column)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, counts_to_offsets(column.value_lengths().to_numpy())


def iter_list_rows(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of a list column as NumPy arrays."""
    values, offsets = flatten_list_array(column)
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
