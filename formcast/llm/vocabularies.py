"""A common interface for pretrained tokenizers, including detection of safe split points."""

import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers

from formcast.llm.arrays import balanced_slices

# The tokenizers library uses about 300 bytes of memory per input byte in a call.
MAX_CHARS_PER_CALL = 2**15

# SentencePiece's whitespace symbol.
_SPACE_MARKER = "▁"
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_CONTEXT_CHARS = 8
_SHARED_TOKENS = 16


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._joined = {
            pair
            for piece_id in range(model.get_piece_size())
            if not model.is_byte(piece_id)
            for pair in pairwise(model.id_to_piece(piece_id))
        }

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._model.encode(list(texts), num_threads=1)

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(map(len, self.encode(texts)))

    def word_ends(self) -> np.ndarray:
        """Return an all-false end-of-word mask, since SentencePiece marks word starts instead."""
        return np.zeros(self._model.get_piece_size(), bool)

    def next_boundary(self, text: str, start: int) -> int:
        """Return the first offset from ``start`` that no token can span, or the end of the text.

        A boundary lies between two characters that are not adjacent in any piece, provided that
        normalization leaves their context unchanged and they cannot merge into an unknown token.
        """
        for offset in range(start, len(text)):
            pair = text[offset - 1 : offset + 1].replace(" ", _SPACE_MARKER)
            if tuple(pair) in self._joined or pair[0] == _SPACE_MARKER:
                continue
            context = text[
                max(offset - _CONTEXT_CHARS, 0) : offset + _CONTEXT_CHARS
            ].strip(" ")
            is_stable = self._model.normalize(context).endswith(
                context.replace(" ", _SPACE_MARKER)
            )
            if is_stable and self._model.unk_id() not in self._model.encode(pair):
                return offset
        return len(text)


class JsonEncoder:
    """An encoder for a tokenizers ``.json`` file, without truncation, padding or special tokens."""

    def __init__(self, content: bytes):
        # Spark gives each task one core, but the library would start a thread per visible core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        normalizer = self._model.normalizer
        pre_tokenizer = self._model.pre_tokenizer
        sample = normalizer.normalize_str("a b") if normalizer else "a b"
        self._splits_words = (
            bool(pre_tokenizer) and len(pre_tokenizer.pre_tokenize_str(sample)) > 1
        )

    def stretches(
        self, text: str, chunk_chars: int = MAX_CHARS_PER_CALL
    ) -> Iterator[list[int]]:
        """Yield the token ids of a text, encoding it in chunks of about ``chunk_chars`` characters.

        Each chunk starts at a token well before the end of the previous chunk, and is accepted
        only if it reproduces the overlapping tokens. This also works inside an arbitrarily long
        word, because a BPE token sequence is correct if every adjacent pair is. If no such split
        point is found, the chunk size is doubled.
        """

        def encode_chunk(start: int, size: int) -> tokenizers.Encoding:
            return self._model.encode(
                text[start : start + size], add_special_tokens=False
            )

        start, size, current = 0, chunk_chars, encode_chunk(0, chunk_chars)
        while start + size < len(text):
            ids = current.ids
            last_idx = len(current) - 2 * _SHARED_TOKENS
            for token_idx in range(last_idx, max(last_idx - 4 * _SHARED_TOKENS, 0), -1):
                (_, prev_end), (offset, _) = map(
                    current.token_to_chars, (token_idx - 1, token_idx)
                )
                if not 0 < prev_end <= offset or unicodedata.combining(
                    text[start + offset]
                ):
                    continue
                next_chunk = encode_chunk(
                    start + offset, next_size := max(chunk_chars, 4 * (size - offset))
                )
                if (
                    next_chunk.ids[:_SHARED_TOKENS]
                    == ids[token_idx : token_idx + _SHARED_TOKENS]
                ):
                    yield ids[:token_idx]
                    start, size, current = start + offset, next_size, next_chunk
                    break
            else:
                size *= 2
                current = encode_chunk(start, size)
        yield current.ids

    def _encodings(
        self, texts: Sequence[str]
    ) -> Iterator[tokenizers.Encoding | np.ndarray]:
        for batch_slice in balanced_slices(list(map(len, texts)), MAX_CHARS_PER_CALL):
            short_texts = [
                text for text in texts[batch_slice] if len(text) <= MAX_CHARS_PER_CALL
            ]
            encoded = iter(
                self._model.encode_batch_fast(short_texts, add_special_tokens=False)
            )
            for text in texts[batch_slice]:
                if len(text) <= MAX_CHARS_PER_CALL:
                    yield next(encoded)
                else:
                    yield np.concatenate(
                        [np.array(ids, np.uint32) for ids in self.stretches(text)]
                    )

    def encode(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return [
            getattr(encoding, "ids", encoding) for encoding in self._encodings(texts)
        ]

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(map(len, self._encodings(texts)))

    def word_ends(self) -> np.ndarray:
        """Return a mask of the token ids that mark the end of a word."""
        vocab = self._model.get_vocab()
        suffix = getattr(self._model.model, "end_of_word_suffix", None)
        mask = np.zeros(max(vocab.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    def next_boundary(self, text: str, start: int) -> int:
        """Return the first offset from ``start`` that no token can span, or the end of the text.

        A boundary lies before a single space between two words, if the pre-tokenizer splits words.
        """
        match = (
            _WORD_BOUNDARY_PATTERN.search(text, start) if self._splits_words else None
        )
        return match.start() if match else len(text)


Encoder = SentencePieceEncoder | JsonEncoder


class Vocabulary(NamedTuple):
    """A tokenizer file's content, serialized with the tasks so executors need no local copy."""

    kind: type[Encoder]
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file by its full path, or from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        encoders_by_suffix = {".model": SentencePieceEncoder, ".json": JsonEncoder}
        if path.suffix not in encoders_by_suffix:
            raise ValueError(f"{name} is neither a .model nor a .json tokenizer")
        return cls(encoders_by_suffix[path.suffix], path.read_bytes())

    def encoder(self) -> Encoder:
        return self.kind(self.content)
