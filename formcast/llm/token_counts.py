"""Exact token counts for full texts, computed in a single pass without a shuffle.

Long texts are split at boundaries that no token can span, the chunks are encoded in batches of
similar byte size, and only the counts are returned from Python. Tokenizer memory therefore
depends on the batch size rather than on text length or skew.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from formcast.llm.arrays import balanced_slices
from formcast.llm.texts import map_texts, encode_utf8
from formcast.llm.vocabularies import Encoder, Vocabulary

CHUNK_CHARS = 2048
BATCH_BYTES = 2**18


def _iter_signed_chunks(
    encoder: Encoder, text: str, chunk_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(chunk, sign)`` pairs whose signed token counts sum to the text's token count.

    Tokenizers handle the start of a text specially. Each chunk after the first therefore includes
    the preceding character to absorb that effect, and the character's own count is subtracted.
    """
    end = encoder.next_boundary(text, chunk_chars)
    yield text[:end], 1
    while end < len(text):
        start = end - 1
        end = encoder.next_boundary(text, end + chunk_chars)
        yield text[start:end], 1
        yield text[start], -1


def count_batch(
    encoder: Encoder, texts: Sequence[bytes], chunk_chars: int, batch_bytes: int
) -> np.ndarray:
    """Return the token count of each text in a non-empty batch."""
    text_indices, chunks, signs = zip(
        *(
            (text_index, chunk, sign)
            for text_index, text in enumerate(texts)
            for chunk, sign in _iter_signed_chunks(
                encoder, text.decode(errors="replace"), chunk_chars
            )
        )
    )
    batches = balanced_slices([len(chunk.encode()) for chunk in chunks], batch_bytes)
    lengths = np.concatenate([encoder.lengths(chunks[batch]) for batch in batches])
    return np.bincount(text_indices, lengths * signs).astype(np.int64)


def token_count(
    text: Column | str,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. ``chunk_chars`` and ``batch_bytes`` never affect the
    result: a span with no safe boundary stays in one chunk regardless of length. SentencePiece
    needs about 60 bytes of memory per byte of such a span.
    """
    if chunk_chars < 1 or batch_bytes < 1:
        raise ValueError("chunk_chars and batch_bytes must be positive")

    def create_batch_counter():
        encoder = vocabulary.encoder()
        return partial(
            count_batch, encoder, chunk_chars=chunk_chars, batch_bytes=batch_bytes
        )

    return map_texts(text, create_batch_counter, pa.int64())


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Null text is treated as empty. Duplicate rows and rows with a null id are counted like any
    other, extra columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        docs[id_col].alias("doc_id"),
        octet_length(encode_utf8(text_col)).cast("long").alias("n_bytes"),
        token_count(text_col, vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)
