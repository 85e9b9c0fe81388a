"""NumPy helpers for ragged arrays: variable-length items stored contiguously."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def balanced_slices(sizes: Sequence[int] | np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices of similar total size, each at most ``target_size`` plus one item."""
    end_offsets = np.cumsum(np.maximum(sizes, 1), dtype=np.int64)
    if not len(end_offsets):
        return []
    num_slices = -(-end_offsets[-1] // target_size)
    boundaries = np.searchsorted(
        end_offsets,
        np.arange(num_slices + 1) * end_offsets[-1] // num_slices,
        side="right",
    )
    return [
        slice(start, stop) for start, stop in pairwise(np.unique(boundaries).tolist())
    ]


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between each pair of adjacent offsets. Empty ranges sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
