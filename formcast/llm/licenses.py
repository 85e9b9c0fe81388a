"""Detect license notices anywhere in a text, in a single pass with no shuffle.

MinHash LSH over overlapping windows retrieves candidate templates, and each candidate is verified
by exact word-shingle containment. There are therefore no false positives, and the false negative
probability has a configurable upper bound.
"""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer

from formcast.llm.arrays import sizes_to_offsets
from formcast.llm.license_notices import NOTICES
from formcast.llm.texts import fold_unicode, map_texts, split_at_spaces
from formcast.llm.window_bands import WindowedLshIndex

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 0.0001
BAND_ROWS = 2

# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_WORDS_AFTER_MARKER = 2
_SPDX_ID_PATTERN = re.compile(r"SPDX-License-Identifier: (\S+)")
_VERSION_PATTERN = re.compile(
    r"(?<=version )\d+(?:\.\d+)*|\d+(?:\.\d+)+", re.IGNORECASE
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "template": pa.int32(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confirmed": pa.bool_(),
        "superseded": pa.bool_(),
    }
)


class _Template(NamedTuple):
    license: str
    number: int
    width: int
    span: int
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray
    required: int
    marks: list[re.Pattern[bytes]]


def _marks(notice: str) -> list[re.Pattern[bytes]]:
    """Compile whole-token patterns for the notice's SPDX id, falling back to its version numbers."""
    if spdx_match := _SPDX_ID_PATTERN.search(notice):
        id_pattern = r"\W+".join(re.findall(r"\w+", spdx_match[1]))
        patterns = [rf"identifier\W+{id_pattern}(?:-only|-or-later)?(?!-?\w|\.\d)"]
    else:
        versions = (
            re.escape(version.removesuffix(".0"))
            for version in _VERSION_PATTERN.findall(notice)
        )
        patterns = [
            rf"(?<!\d)(?<!\d\.){version}(?:\.0)?(?!\.?\d)" for version in versions
        ]
    return [re.compile(pattern.encode(), re.IGNORECASE) for pattern in patterns]


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an odd 32-bit hash for each shingle of ``width`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO_64
    return (hashes >> 32).astype(np.uint32) | 1


def _find_best_window(
    occurrences: Iterator[tuple[int, tuple]], span: int
) -> tuple[int, int, int]:
    """Find the window of at most ``span`` positions with the most distinct shingles.

    Returns the distinct count and the positions of the window's first and last shingle.
    """
    best = (0, 0, 0)
    window = deque()
    counts = Counter()
    for position, shingle in occurrences:
        window.append((position, shingle))
        counts[shingle] += 1
        while window[0][0] <= position - span or counts[window[0][1]] > 1:
            _, evicted = window.popleft()
            counts[evicted] -= 1
            if not counts[evicted]:
                del counts[evicted]
        if len(counts) > best[0]:
            best = len(counts), window[0][0], position
    return best


def _rank_matches(matches: list[tuple[_Template, int, int, int, bool]]) -> list[dict]:
    """Rank (template, matched shingle count, start, end, confirmed) tuples, best match first."""
    ranked = []
    for template, n_matched, start, end, confirmed in sorted(
        matches,
        key=lambda m: (not m[4], -m[1] / len(m[0].shingles), -m[1], m[0].number),
    ):
        active_matches = (other for other in ranked if not other["superseded"])
        superseded = any(
            start < other["end"] and other["start"] < end for other in active_matches
        )
        containment = n_matched / len(template.shingles)
        values = (
            template.license,
            template.number,
            containment,
            start,
            end,
            confirmed,
            superseded,
        )
        ranked.append(dict(zip(_MATCH_TYPE.names, values)))
    return ranked


class LicenseScanner:
    """Scan texts for ``notices``, given as (license name, notice text) pairs.

    Matching ignores case, punctuation and whitespace in any script. A template is the set of a
    notice's shingles of ``shingle_words`` words; a shorter notice becomes a single shingle. A
    template matches when at least ``min_containment`` of its shingles occur within one window of
    the text. The window size is the notice's length in shingles, rounded up to a power of two.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        shingle_words: int = SHINGLE_WORDS,
        min_containment: float = MIN_CONTAINMENT,
        miss_probability: float = MISS_PROBABILITY,
        band_rows: int = BAND_ROWS,
    ):
        templates_by_shape = defaultdict(list)
        for notice_idx, (name, notice) in enumerate(notices):
            if not (words := fold_unicode(notice.encode()).split()):
                raise ValueError(f"notice {notice_idx} of {name} has no words")
            width = min(shingle_words, len(words))
            span = 1 << (len(words) - width).bit_length()
            shingles = frozenset(zip(*(words[offset:] for offset in range(width))))
            hashes = np.unique(_hash_shingles(_hash_words(words), width))
            min_shingles = ceil(round(min_containment * len(shingles), 9))
            templates_by_shape[width, span].append(
                _Template(
                    name,
                    notice_idx,
                    width,
                    span,
                    shingles,
                    hashes,
                    min_shingles,
                    _marks(notice),
                )
            )
        self._templates = dict(templates_by_shape)
        self.indexes = {
            (width, span): WindowedLshIndex(
                [template.hashes for template in templates],
                [template.required for template in templates],
                span,
                band_rows,
                miss_probability,
            )
            for (width, span), templates in templates_by_shape.items()
        }

    def scan_batch(self, texts: Sequence[bytes]) -> list[list[dict]]:
        terms, codes, offsets, spans = split_at_spaces(list(map(fold_unicode, texts)))
        terms, text_starts = terms.to_pylist(), sizes_to_offsets(
            [len(text) + 1 for text in texts]
        )
        word_hashes = _hash_words(terms)[codes]
        hashes = {
            width: _hash_shingles(word_hashes, width)
            for width in {w for w, _ in self.indexes}
        }

        def find_occurrences(
            template: _Template, first: int, count: int
        ) -> Iterator[tuple[int, tuple]]:
            is_candidate = np.isin(
                hashes[template.width][first : first + count], template.hashes
            )
            for position in (first + np.flatnonzero(is_candidate)).tolist():
                shingle = tuple(
                    terms[code] for code in codes[position : position + template.width]
                )
                if shingle in template.shingles:
                    yield position, shingle

        def get_byte_range(text_idx: int, first: int, last: int) -> list[int]:
            clipped = np.clip(
                [first, last], offsets[text_idx], offsets[text_idx + 1] - 1
            )
            return (spans[clipped, [0, 1]] - text_starts[text_idx]).tolist()

        matches = [[] for _ in texts]
        for (width, span), index in self.indexes.items():
            counts = np.maximum(np.diff(offsets) - width + 1, 0)
            for text_idx, template_idx in set(
                index.candidates(hashes[width], offsets[:-1], counts)
            ):
                template = self._templates[width, span][template_idx]
                occurrences = find_occurrences(
                    template, offsets[text_idx], counts[text_idx]
                )
                n_matched, first, last = _find_best_window(occurrences, span)
                if n_matched >= template.required:
                    last, n_missing = (
                        last + width - 1,
                        len(template.shingles) - n_matched,
                    )
                    search_range = get_byte_range(
                        text_idx,
                        first - n_missing,
                        last + n_missing + _WORDS_AFTER_MARKER,
                    )
                    confirmed = all(
                        pattern.search(texts[text_idx], *search_range)
                        for pattern in template.marks
                    )
                    matches[text_idx].append(
                        (
                            template,
                            n_matched,
                            *get_byte_range(text_idx, first, last),
                            confirmed,
                        )
                    )
        return list(map(_rank_matches, matches))

    def matches(self, text: Column | str) -> Column:
        """Return an array column with the best match for each matching template.

        Each match has the ``license``, the ``template`` (an index into the notices), the
        ``containment`` of the best window (the first on ties), and that window's ``start`` and
        ``end`` as UTF-8 byte offsets. Similar licenses match each other's notices, so a match is
        ``confirmed`` only if the notice's full SPDX id or version appears at that location. It is
        ``superseded`` if it overlaps a higher-ranked match. Matches are ranked by confirmation,
        then containment, then matched shingle count, then template order.
        """
        return map_texts(text, lambda: self.scan_batch, pa.list_(_MATCH_TYPE))

    def scan(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` with each confirmed, non-superseded match, or nulls if there is none.

        Null and empty texts have no matches. Texts are never truncated, and memory use is
        proportional to the word count. Duplicate rows and rows with a null id are scanned like any
        other, extra columns are ignored, and empty input gives an empty result.
        """
        matches_df = docs.select(
            docs[id_col].alias("doc_id"), self.matches(text_col).alias("matches")
        )
        accepted = F.filter(
            "matches", lambda match: match["confirmed"] & ~match["superseded"]
        )
        return matches_df.select("doc_id", inline_outer(accepted)).drop(
            "confirmed", "superseded"
        )
