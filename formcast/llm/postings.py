"""Encode and intersect the positional posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from formcast.llm.arrays import balanced_slices, expand_ranges, sizes_to_offsets

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_GAP_DTYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 2**19


def _pack_sort_keys(group_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack group ids and positions into int64 keys that sort by group and then by position."""
    return (group_ids.astype(np.int64) << _POSITION_BITS) + positions


def delta_encode_postings(positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode non-empty ascending lists, each as its first position followed by the gaps."""
    offsets = sizes_to_offsets(sizes)
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = (offsets * _GAP_DTYPE.itemsize).astype(np.int32), gaps.astype(_GAP_DTYPE)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def build_posting_lists(codes: np.ndarray) -> pa.Array:
    """Build a delta-encoded posting list for each term, given the term id at each position."""
    sorted_keys = np.sort(_pack_sort_keys(codes, np.arange(len(codes))))
    return delta_encode_postings(sorted_keys & _POSITION_MASK, np.bincount(codes))


def merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans within each group, given (group id, start, end) rows."""
    matches = matches[np.argsort(_pack_sort_keys(matches[:, 0], matches[:, 1]))]
    group_ids, starts, ends = matches.T
    running_max_end = np.maximum.accumulate(
        np.concatenate([[-1], _pack_sort_keys(group_ids, ends)])
    )
    first_rows = np.flatnonzero(
        _pack_sort_keys(group_ids, starts) >= running_max_end[:-1]
    )
    return np.column_stack(
        [
            group_ids[first_rows],
            starts[first_rows],
            np.maximum.reduceat(ends, first_rows),
        ]
    )


class Segment:
    """The decoded posting lists of the query terms in one segment.

    ``numbers`` holds the term id of each list. Term ids are below ``term_count``. The id
    ``term_count`` itself is reserved for the list of document boundaries: the start position of
    each document, followed by the end of the last.
    """

    def __init__(self, numbers: np.ndarray, postings: list[bytes], term_count: int):
        self._sizes = np.zeros(term_count + 1, np.int32)
        self._sizes[numbers] = [
            len(encoded) // _GAP_DTYPE.itemsize for encoded in postings
        ]
        self._offsets = sizes_to_offsets(self._sizes)
        prefix_sums = sizes_to_offsets(
            np.frombuffer(
                b"".join(postings[i] for i in np.argsort(numbers)), _GAP_DTYPE
            )
        )
        shifts = _pack_sort_keys(
            np.arange(term_count + 1), -prefix_sums[self._offsets[:-1]]
        )
        self._keys = prefix_sums[1:] + np.repeat(shifts, self._sizes)
        self.boundaries = self._keys[self._offsets[term_count] :] & _POSITION_MASK

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, positions, side="right") - 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is far past the end of the segment.
        """
        next_keys = self._keys[
            np.searchsorted(
                self._keys, _pack_sort_keys(terms, np.maximum(positions, 0))
            )
        ]
        return next_keys - _pack_sort_keys(terms, 0)

    def matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of (phrase, start, end) rows for a term id matrix with one phrase per row.

        Candidate starts come from the posting list of the phrase's rarest term, shifted back by the
        term's offset in the phrase. The other lists filter the candidates from rarest to most
        frequent, so the long lists of common words are only binary-searched and never scanned.
        """
        phrase_indices = np.flatnonzero(self._sizes[phrases].all(axis=1))
        phrases = phrases[phrase_indices]
        offsets = np.argsort(self._sizes[phrases], axis=1)
        terms = np.take_along_axis(phrases, offsets, axis=1)
        for row_slice in balanced_slices(
            self._sizes[terms[:, 0]], _CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            rarest_terms = terms[row_slice, 0]
            rows, key_indices = expand_ranges(
                self._offsets[rarest_terms], self._sizes[rarest_terms]
            )
            rows += row_slice.start
            starts = (self._keys[key_indices] & _POSITION_MASK) - offsets[rows, 0]
            for rank in range(1, phrases.shape[1]):
                expected = starts + offsets[rows, rank]
                within_slop = (
                    self._next(terms[rows, rank], expected - slop) <= expected + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            rows, starts, ends = self._in_order(phrases, rows, starts, slop)
            yield np.column_stack([phrase_indices[rows], starts, ends])

    def _in_order(
        self, phrases: np.ndarray, rows: np.ndarray, max_starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify each candidate start from ``max_starts - slop`` to ``max_starts``.

        Returns the rows, starts and ends of the matches whose terms appear in order, within
        ``slop`` and in a single document.
        """
        candidate_indices, starts = expand_ranges(
            max_starts - slop, np.full(len(max_starts), slop + 1)
        )
        unique_keys = np.unique(
            _pack_sort_keys(rows[candidate_indices], starts)[starts >= 0]
        )
        rows = unique_keys >> _POSITION_BITS
        starts = unique_keys & _POSITION_MASK
        ends = starts
        for offset in range(phrases.shape[1]):
            positions = self._next(phrases[rows, offset], ends)
            within_slop = positions <= starts + (offset + slop if offset else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = positions[within_slop] + 1
        within_doc = ends <= self.boundaries[self.document_at(starts) + 1]
        return rows[within_doc], starts[within_doc], ends[within_doc]
