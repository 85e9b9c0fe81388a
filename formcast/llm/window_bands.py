"""MinHash LSH for retrieving candidate templates from overlapping windows of long texts."""

from collections.abc import Iterator, Sequence
from math import ceil, log, log1p

import numpy as np

from formcast.llm.arrays import expand_ranges

_SHINGLE_BATCH_SIZE = 2**15
_SLOTS_PER_KEY = 256


def compute_num_bands(similarity: float, rows: int, miss_probability: float) -> int:
    """Return the fewest bands that meet ``miss_probability`` at the given Jaccard similarity."""
    return (
        1
        if similarity == 1
        else ceil(log(miss_probability) / log1p(-(similarity**rows)))
    )


class WindowedLshIndex:
    """An LSH index of templates, given as sets of odd 32-bit hashes of at most ``span`` shingles.

    A text is split into blocks of ``span`` shingles, and a window is two consecutive blocks, so
    any run of ``span`` shingles lies within one window. A run that contains the ``required``
    number of a template's shingles gives a lower bound on the window's Jaccard similarity, and
    the number of bands is chosen for that worst case.
    """

    def __init__(
        self,
        templates: Sequence[np.ndarray],
        required: Sequence[int],
        span: int,
        rows: int,
        miss_probability: float,
    ):
        self.span, self.rows = span, rows
        # A run of one shingle cannot straddle two blocks.
        self._reach = 1 if span > 1 else 0
        window_size = span * (1 + self._reach)
        self.least_similarity = min(
            n / (window_size + len(t) - n) for t, n in zip(templates, required)
        )
        self.bands = compute_num_bands(self.least_similarity, rows, miss_probability)
        rng = np.random.default_rng(span)
        self._permuting, self._mixing = (
            rng.integers(2**32, size=(2, self.bands * rows)) | 1
        )
        keys = np.concatenate(
            [self._keys(self._minima(t[:, None])).ravel() for t in templates]
        )
        order = np.argsort(keys)
        self._known, self._owners = keys[order], order // self.bands
        # Nearly all lookups miss, so prefilter on the keys' leading bits to skip the binary search.
        self._shift = max(32 - (len(keys) * _SLOTS_PER_KEY).bit_length(), 8)
        self._slots = np.zeros(2 ** (32 - self._shift), bool)
        self._slots[keys >> self._shift] = True

    @property
    def collision_probability(self) -> float:
        """The minimum probability that a matching window retrieves its template."""
        return 1 - (1 - self.least_similarity**self.rows) ** self.bands

    def _minima(self, blocks: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each column of hashes."""
        signatures = np.empty((len(self._permuting), blocks.shape[1]), np.uint32)
        permuted = np.empty_like(blocks)
        for multiplier, row in zip(self._permuting.astype(np.uint32), signatures):
            np.minimum.reduce(np.multiply(blocks, multiplier, out=permuted), out=row)
        return signatures

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        signatures *= self._mixing.astype(np.uint32)[:, None]
        return signatures.reshape(self.rows, self.bands, -1).sum(
            axis=0, dtype=np.uint32
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, template) index pairs that share a band, possibly with duplicates.

        Text n consists of the ``counts[n]`` shingles starting at ``hashes[offsets[n]]``.
        """
        text_ids, block_ids = expand_ranges(0, -(-counts // self.span))
        starts = offsets[text_ids] + block_ids * self.span
        last_positions = (offsets + counts - 1)[text_ids]
        batch_size = max(_SHINGLE_BATCH_SIZE // max(self.span, self.bands // 8), 1)
        for batch_start in range(0, len(text_ids), batch_size):
            batch = slice(batch_start, batch_start + batch_size + self._reach)
            positions = np.minimum(
                starts[batch] + np.arange(self.span)[:, None], last_positions[batch]
            )
            signatures = self._minima(hashes[positions])
            if self._reach:
                last_blocks = np.flatnonzero(np.diff(text_ids[batch]))
                last_signatures = signatures[:, last_blocks]
                signatures[:, :-1] = np.minimum(signatures[:, :-1], signatures[:, 1:])
                signatures[:, last_blocks] = last_signatures
            keys = self._keys(signatures)[:, :batch_size]
            prefilter_hits = np.flatnonzero(self._slots.take(keys >> self._shift))
            bands, windows = np.divmod(prefilter_hits, keys.shape[1])
            probe_keys = keys[bands, windows]
            low = self._known.searchsorted(probe_keys)
            high = self._known.searchsorted(probe_keys, "right")
            hits, entries = expand_ranges(low, high - low)
            yield from set(
                zip(
                    text_ids[batch][windows[hits]].tolist(),
                    self._owners[entries].tolist(),
                )
            )
