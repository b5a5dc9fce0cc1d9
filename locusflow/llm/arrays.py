"""Vectorised helpers for executor-side code: hashing, ragged arrays and spans."""

import numpy as np
import pyarrow as pa

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one symbol."""
    return hashes * _HASH_BASE + symbols


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` symbols starting at each position, truncated at the array end."""
    hashes = symbols.copy()
    for shift in range(1, width):
        hashes[:-shift] *= _HASH_BASE
        hashes[:-shift] += symbols[shift:]
    return hashes


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign well-mixed hashes to buckets using their upper 32 bits."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).astype(np.uint32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted array. Return a membership mask and indices, valid where found."""
    if not len(sorted_array):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return sorted_array[indices] == values, indices


def isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Check whether each value is in a sorted array."""
    return search_sorted(sorted_array, values)[0]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. The result is sorted."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def list_column(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Build an Arrow array with one list per row from values sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
