"""Utilities for batching, normalizing and splitting UTF-8 encoded text."""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from formcast.llm.arrays import balanced_slices, expand_ranges, sizes_to_offsets

BATCH_BYTES = 2**20
ARROW_BATCH_BYTES = 8_000_000

_WHITESPACE_PATTERN = re.compile(rb"\s")
_NON_ASCII_PATTERN = re.compile(rb"[\xc2-\xf4][\x80-\xbf]{1,3}")
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured.

    Spark's default suits short rows. Text rows reach that limit, and each running task then holds
    several copies of a batch off-heap, where executors have little memory. Only the built-in
    reports and the pipeline call this; operators never modify the session config.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def release_arrow_memory() -> None:
    """Release unused Arrow memory at the end of a task so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    return balanced_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def map_texts(
    text: Column | str,
    batch_fn_factory: Callable[[], Callable[[list[bytes]], Sequence]],
    return_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF, in batches of about ``batch_bytes``.

    Each task calls ``batch_fn_factory`` once to create the function it applies to every batch.
    """

    @arrow_udf(from_arrow_type(return_type))
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in arrays:
            batches = (
                texts[rows].to_pylist() for rows in slices_by_bytes(texts, batch_bytes)
            )
            results = [pa.array(batch_fn(batch), return_type) for batch in batches]
            yield pa.chunked_array(results, return_type).combine_chunks()
        release_arrow_memory()

    return apply(encode_utf8(text))


def chunk_at_whitespace(text: bytes, chunk_bytes: int = BATCH_BYTES) -> Iterator[bytes]:
    """Yield chunks split at ASCII whitespace, to avoid materializing all words of a long text."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + chunk_bytes)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


def plain_spaces(text: bytes) -> bytes:
    """Replace each ASCII whitespace character with a space."""
    return text.translate(_WHITESPACE_TO_SPACES)


def fold(text: bytes) -> bytes:
    """Lowercase A to Z and replace non-alphanumeric ASCII characters with spaces."""
    return text.translate(_CASE_FOLD_TABLE)


@lru_cache(maxsize=2**16)
def _fold_character_case(encoded: bytes) -> bytes:
    character = encoded.decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LMN":
        return b" " * len(encoded)
    lower = character.lower().encode()
    return lower if len(lower) == len(encoded) else encoded


def fold_unicode(text: bytes) -> bytes:
    """Extend ``fold`` to Unicode case, punctuation and whitespace, preserving byte offsets."""
    return _NON_ASCII_PATTERN.sub(
        lambda match: _fold_character_case(match[0]), fold(text)
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts, concatenated in input order."""

    terms: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """For each word, its index in ``terms``."""
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    spans: np.ndarray
    """Each word's start and end byte offsets within the texts joined by single spaces."""


def split_normalized_words(texts: Sequence[bytes]) -> WordBatch:
    return split_at_spaces(list(map(fold, texts)))


def split_at_spaces(
    texts: Sequence[bytes], max_word_bytes: int | None = None
) -> WordBatch:
    """Split texts on spaces. If ``max_word_bytes`` is set, longer words are split further."""
    joined = b" ".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    if max_word_bytes:
        oversized = np.flatnonzero(spans[:, 1] - spans[:, 0] > max_word_bytes)
        words, parts = expand_ranges(
            1, (spans[oversized, 1] - spans[oversized, 0] - 1) // max_word_bytes
        )
        splits = spans[oversized[words], 0] + parts * max_word_bytes
        spans = np.insert(
            spans, (2 * oversized[words] + 1).repeat(2), splits.repeat(2)
        ).reshape(-1, 2)
    buffers = sizes_to_offsets(spans[:, 1] - spans[:, 0]), joined.translate(None, b" ")
    words = pa.Array.from_buffers(
        pa.large_binary(), len(spans), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    offsets = np.searchsorted(
        spans[:, 0], sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return WordBatch(words.dictionary, words.indices.to_numpy(), offsets, spans)
