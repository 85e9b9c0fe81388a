"""Bin packing on a histogram of item lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, so the whole corpus is packed from at most ``capacity``
counts. Equally filled bins are run-length encoded, so running time and output size depend on the
capacity and not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """A run of ``bins`` bins from ``first_bin``, each with ``per_bin`` items at ``first_offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    first_offset: int


def find_dominant_set(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the item lengths of a bin that dominates all others containing the given item, if any.

    ``counts[n]`` is the number of items of length n, up to the capacity. Bin A dominates bin B if
    B's items can be grouped so that each group is no longer than a distinct item of A; some optimal
    packing then contains A. As in Martello and Toth (1990), sets of up to three items are tried.
    """
    free_space = len(counts) - 1 - length
    candidate_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # Two more items fit, but never three. Pair each item with the longest earlier one that fits.
    pair_bounds = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    longer = candidates[pair_bounds > 0]
    shorter = candidates[pair_bounds[pair_bounds > 0] - 1]
    if (longer + shorter).max() <= largest:
        return [length, largest]
    if longer[-1] == largest and shorter[-1] == shorter.max():
        return [length, largest, int(shorter[-1])]
    return None


def reduce_instance(counts: np.ndarray) -> tuple[list[tuple[Counter, int]], np.ndarray]:
    """Return the dominant bins with their multiplicities, and the remaining item counts.

    Removing items only eliminates alternatives, so a dominant bin is fixed as many times as the
    counts allow. It can also make other bins dominant, so the scan repeats until none is found.
    """
    counts, fixed_bins, prev_num_fixed = counts.copy(), [], None
    while prev_num_fixed != len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := find_dominant_set(counts, length)):
                bin_contents = Counter(lengths)
                num_bins = int(
                    min(
                        counts[item_length] // per_bin
                        for item_length, per_bin in bin_contents.items()
                    )
                )
                np.subtract.at(counts, lengths, num_bins)
                fixed_bins.append((bin_contents, num_bins))
    return fixed_bins, counts


def best_fit_decreasing(counts: np.ndarray, first_bin: int = 0) -> Iterator[Placement]:
    """Place each item, longest first, into the fullest bin that still has room for it."""
    capacity = len(counts) - 1
    # Runs of (free space, first bin, bin count). The last has enough empty bins for every item.
    runs = [(capacity, first_bin, int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[length])
        while remaining_items:
            free_space, run_start, available_bins = runs.pop(
                bisect_left(runs, (length,))
            )
            per_bin = min(free_space // length, remaining_items)
            num_bins = min(available_bins, remaining_items // per_bin)
            yield Placement(length, run_start, num_bins, per_bin, capacity - free_space)
            remaining_items -= num_bins * per_bin
            insort(runs, (free_space - per_bin * length, run_start, num_bins))
            if num_bins < available_bins:
                insort(
                    runs, (free_space, run_start + num_bins, available_bins - num_bins)
                )


def pack_length_histogram(
    histogram: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Return placements for ``histogram[length]`` items of each length, in bins numbered from 0."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, remaining_counts = reduce_instance(counts)
    placements, first_bin = [], 0
    for bin_contents, num_bins in fixed_bins:
        offset = 0
        for length, per_bin in bin_contents.items():
            placements.append(Placement(length, first_bin, num_bins, per_bin, offset))
            offset += length * per_bin
        first_bin += num_bins
    return [*placements, *best_fit_decreasing(remaining_counts, first_bin)]
