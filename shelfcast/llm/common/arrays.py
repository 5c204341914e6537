"""Hashing and indexing utilities for NumPy arrays."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each contiguous group of values delimited by ``offsets``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_groups = np.flatnonzero(np.diff(offsets))
    sums[nonempty_groups] = np.add.reduceat(
        values, offsets[nonempty_groups], dtype=dtype
    )
    return sums


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def sequence_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span of pre-hashed values. Intended for spans of up to a few dozen elements."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        updated_hashes = mix64(hashes + values.take(starts + offset, mode="clip"))
        hashes = np.where(offset < lengths, updated_hashes, hashes)
    return hashes


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute ``sequence_hashes`` over a sliding window, truncated at the end of the array."""
    hashes = np.zeros(len(values), np.uint64)
    for offset in range(min(window_size, len(values))):
        num_windows = len(values) - offset
        hashes[:num_windows] = mix64(hashes[:num_windows] + values[offset:])
    return hashes


def distinct_by_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the new group offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    return sorted_values[is_first[:-1]], counts_to_offsets(
        group_sums(is_first[:-1], offsets)
    )
