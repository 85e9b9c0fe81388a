"""Find all maximal repetitions in a batch of sequences, using multi-scale minimizers as seeds.

Each scale covers periods from ``min_period`` to ``max_period``, which is 1.5 times ``min_period``.
It hashes every k-mer (substring) of ``max_period`` symbols and keeps the minimum hash in each
window (Roberts et al., 2004). A window spans at most two periods, so a run of three periods
contains two identical windows one period apart, which have equal minimizers. A k-mer covers a full
period, so it cannot recur any earlier within the run. It is therefore enough to pair each
minimizer with its next occurrence, and to extend the pairs whose distance is in the scale's range
by comparing symbols directly.

There are no false positives. A run is missed only on a 64-bit hash collision between two of its
k-mers.
"""

from collections.abc import Iterator

import numpy as np

from formcast.llm.arrays import expand_ranges, sizes_to_offsets, find_run_starts

# Shorter periods leave no room for a window, and comparing at each lag is cheaper anyway.
FIRST_SCALE = 16

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POSITION_MASK = np.uint64(2**32 - 1)

_PeriodicSpan = tuple[int, int, int]


def _extend_hashes(hashes: np.ndarray, length: int, target_length: int) -> np.ndarray:
    """Derive the hashes of all k-mers of ``target_length`` from those of ``length``.

    Each hash combines two shorter k-mers that cover the longer one, so a scale costs one pass.
    """
    while length < target_length:
        shift = min(length, target_length - length)
        mixed = hashes[:-shift] * _HASH_MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[shift:]
        mixed *= _HASH_MULTIPLIERS[1]
        hashes, length = mixed, length + shift
    return hashes


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the sliding-window minima, ascending. Ties go to the leftmost."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        shift = min(width, window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift
    return (minima[find_run_starts(minima)] & _POSITION_MASK).astype(np.int64)


def _find_seeds(
    hashes: np.ndarray, min_period: int, max_period: int
) -> list[list[int]]:
    """Return sorted (distance, position) pairs for minimizers that next recur in the period range."""
    positions = find_minimizers(hashes, window=2 * min_period - max_period + 1)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    distances = np.diff(positions)
    is_seed = (
        (hashes[positions[:-1]] == hashes[positions[1:]])
        & (distances >= min_period)
        & (distances <= max_period)
    )
    pairs = np.column_stack([distances[is_seed], positions[:-1][is_seed]])
    return pairs[np.lexsort(pairs.T[::-1])].tolist()


def _common_prefix_length(left: np.ndarray, right: np.ndarray, step: int) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    size, start = min(len(left), len(right)), 0
    while start < size:
        end = min(start + step, size)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start, step = end, 2 * step
    return size


def _extend_seeds(
    symbols: np.ndarray, seeds: list[list[int]]
) -> Iterator[_PeriodicSpan]:
    """Extend each seed to the maximal span with its period, skipping seeds already covered."""
    last_period = end = 0
    for period, pos in seeds:
        if period != last_period or pos + period >= end:
            next_pos = pos + period
            start = pos - _common_prefix_length(
                symbols[:pos][::-1], symbols[:next_pos][::-1], period
            )
            last_period = period
            end = next_pos + _common_prefix_length(
                symbols[pos:], symbols[next_pos:], period
            )
            yield start, end, period


def _scan_period(
    symbols: np.ndarray, period: int, min_length: int
) -> Iterator[_PeriodicSpan]:
    """Yield the maximal spans with the given period and at least ``min_length`` symbols."""
    is_match = np.concatenate([[False], symbols[:-period] == symbols[period:], [False]])
    edges = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] + period >= min_length].tolist():
        yield start, end + period, period


def find_runs(
    codes: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return runs as (sequence, start, length, period) rows, sorted by sequence, start and period.

    Sequence n consists of the non-negative ``codes`` from ``offsets[n]`` to ``offsets[n + 1]``. A
    run has at least ``min_length`` symbols and at least ``min_repeats`` repetitions of its smallest
    period. ``min_repeats`` must be 3 or more.
    """
    # Sort longest first, so each scale reads only the sequences long enough to contain its runs.
    # Each sequence ends in a unique sentinel, so runs cannot cross sequence boundaries.
    order = np.argsort(-np.diff(offsets), kind="stable")
    sizes = np.diff(offsets)[order]
    reordered_codes = codes[expand_ranges(offsets[order], sizes)[1]]
    symbols = np.insert(reordered_codes, np.cumsum(sizes), -1 - np.arange(len(sizes)))
    seq_offsets = sizes_to_offsets(sizes + 1)

    def min_run_length(period: int) -> int:
        return max(min_length, min_repeats * period)

    def scan_limit(period: int) -> int:
        return seq_offsets[np.count_nonzero(sizes >= min_run_length(period))]

    spans = []
    for period in range(1, FIRST_SCALE):
        spans += _scan_period(
            symbols[: scan_limit(period)], period, min_run_length(period)
        )
    hashes = symbols.astype(np.uint64)
    kmer_length = 1
    min_period = FIRST_SCALE
    while scan_limit(min_period):
        max_period = min_period + min_period // 2
        hashes = _extend_hashes(
            hashes[: scan_limit(min_period)], kmer_length, max_period
        )
        kmer_length = max_period
        spans += _extend_seeds(symbols, _find_seeds(hashes, min_period, max_period))
        min_period = max_period + 1

    # The same span can also be found at a multiple of its period, so keep only the smallest.
    period_by_span = {}
    for start, end, period in sorted(spans):
        if end - start >= min_run_length(period):
            period_by_span.setdefault((start, end), period)
    starts, ends, periods = (
        np.array([(*k, v) for k, v in period_by_span.items()], int).reshape(-1, 3).T
    )
    seq_indices = np.searchsorted(seq_offsets, starts, side="right") - 1
    runs = np.column_stack(
        [order[seq_indices], starts - seq_offsets[seq_indices], ends - starts, periods]
    )
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
