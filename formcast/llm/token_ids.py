"""Encode full texts as token ids, serialized as little-endian uint32."""

import re
import string
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formcast.llm.arrays import balanced_slices, sizes_to_offsets, sum_ranges
from formcast.llm.texts import plain_spaces, chunk_at_whitespace, split_at_spaces
from formcast.llm.vocabularies import Encoder, Vocabulary

ID = np.dtype("<u4")
BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 24 * 2**20

_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 16
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
# Punctuation that does not appear in contractions or special tokens.
_PUNCTUATION = '!"#$%&()*+,-./:;?@'
_PUNCTUATION_AFTER_LETTER = re.compile(
    f"[{re.escape(_PUNCTUATION)}](?<=[a-z].)".encode()
)
_PROBE_TEXT = f" Two  words,\tthen\r\nit's\x0b4.2\x0cété . a.b,'s c... a{'b'.join(_PUNCTUATION)}".encode()


def _encode_full_texts(encoder: Encoder, texts: Sequence[bytes]) -> list[bytes]:
    encoded = encoder.encode([text.decode(errors="replace") for text in texts])
    return [np.array(ids, ID).tobytes() for ids in encoded]


def _normalize_spacing(text: bytes) -> bytes:
    """Repair invalid UTF-8, normalize whitespace and add a space between a-z and punctuation."""
    valid_utf8 = text.decode(errors="replace").encode()
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", plain_spaces(valid_utf8))


def _entries(words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """Build cache entries that map word ``i`` to ``ids[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets * ID.itemsize), pa.py_buffer(ids)]
    ids_per_word = pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
    return pa.record_batch([words, ids_per_word], _CACHE_SCHEMA)


class _CachedWordEncoder:
    """Encodes each distinct word once, for tokenizers that discard whitespace between words.

    Words and their token ids are stored in an LRU cache of about ``memory_bytes``.
    """

    def __init__(self, encoder: Encoder, memory_bytes: int):
        self._encoder = encoder
        self._word_ends = encoder.word_ends()
        upper_ids, lower_ids = encoder.encode(
            [string.ascii_uppercase, string.ascii_lowercase]
        )
        self._ignores_case = upper_ids == lower_ids and self._word_ends[lower_ids].any()
        self._known = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        self._memory_bytes = memory_bytes

    def _ids_and_offsets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, ID)], []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            encoded = self._encoder.encode(batch)
            ids.append(np.fromiter(chain.from_iterable(encoded), ID))
            sizes += map(len, encoded)
        return np.concatenate(ids), sizes_to_offsets(sizes)

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Encode alphabetic words in concatenated groups to amortize the per-text overhead.

        Every word has at least one end-of-word token. If a group has exactly one per word, its
        ids are split at those tokens. Returns a mask of the words encoded this way, and their
        cache entries.
        """
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        groups = pa.LargeListArray.from_arrays(bounds, words)
        ids, offsets = self._ids_and_offsets(
            pc.binary_join(groups, pa.scalar(" ", words.type))
        )
        splittable = sum_ranges(
            self._word_ends[ids].astype(np.int64), offsets
        ) == np.diff(bounds)
        ids = ids[np.repeat(splittable, np.diff(offsets))]
        end_offsets = np.flatnonzero(self._word_ends[ids]) + 1
        is_encoded = np.repeat(splittable, np.diff(bounds))
        return is_encoded, _entries(
            words.filter(is_encoded), ids, np.append(0, end_offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding cache misses and updating the cache."""
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary
        cache = self._known
        positions = pc.index_in(cache["word"], distinct)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        alphabetic = misses[
            pc.utf8_is_alpha(distinct.take(misses)).to_numpy(zero_copy_only=False)
        ]
        is_encoded, grouped_entries = self._encode_together(distinct.take(alphabetic))
        remaining = misses[np.isin(misses, alphabetic[is_encoded], invert=True)]
        single_entries = _entries(
            distinct.take(remaining), *self._ids_and_offsets(distinct.take(remaining))
        )
        hit_entries = cache.filter(positions.is_valid())
        unused_entries = cache.filter(positions.is_null())
        cache = pa.concat_batches(
            [hit_entries, grouped_entries, single_entries, unused_entries]
        )
        self._known = cache[: len(cache) * self._memory_bytes // max(cache.nbytes, 1)]
        cache_rows = np.empty(len(distinct), np.int64)
        cache_rows[np.concatenate([hits, alphabetic[is_encoded], remaining])] = (
            np.arange(len(distinct))
        )
        return cache["ids"].take(cache_rows[dict_array.indices.to_numpy()])

    def _encode_runs(self, chunks: Sequence[bytes]) -> list[bytes]:
        terms, codes, offsets, _ = split_at_spaces(
            list(map(_normalize_spacing, chunks))
        )
        words = terms.view(pa.large_string())
        if self._ignores_case:
            words = pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)
        _, offsets_buffer, data_buffer = self._look_up(words).take(codes).buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[offsets].tolist()
        return [data_buffer[start:end].to_pybytes() for start, end in pairwise(bounds)]

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        chunks_per_text = [list(chunk_at_whitespace(text)) for text in texts]
        chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
        batches = balanced_slices(list(map(len, chunks)), BATCH_BYTES)
        encoded = (ids for batch in batches for ids in self._encode_runs(chunks[batch]))
        return [
            b"".join(islice(encoded, len(text_chunks)))
            for text_chunks in chunks_per_text
        ]


@lru_cache(maxsize=1)
def batch_encoder(
    vocabulary: Vocabulary, memory_bytes: int = CACHE_BYTES
) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Return a function that encodes a batch of UTF-8 texts into each text's full token ids.

    Most words in a corpus repeat, so cached per-word encoding is used if it matches full-text
    encoding on a probe text. Each Python worker caches the most recent function, so its tasks
    share the tokenizer and the word cache. ``memory_bytes`` limits the size of the word cache and
    never affects the result.
    """
    encoder = vocabulary.encoder()
    encode_full = partial(_encode_full_texts, encoder)
    encode_cached = _CachedWordEncoder(encoder, memory_bytes)
    return (
        encode_cached
        if encode_cached([_PROBE_TEXT]) == encode_full([_PROBE_TEXT])
        else encode_full
    )
