"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., 2024). Spark builds a histogram of
chunk lengths, ``bin_packing`` computes placements from it, and each chunk is assigned the slot that
matches its rank by length. The corpus is therefore packed globally rather than per shard.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formcast.llm.arrays import sizes_to_offsets
from formcast.llm.bin_packing import Placement, pack_length_histogram
from formcast.llm.texts import release_arrow_memory, slices_by_bytes, encode_utf8
from formcast.llm.token_ids import BATCH_BYTES, ID, batch_encoder
from formcast.llm.vocabularies import Vocabulary
from formcast.operators.reuse import materialize_to_parquet

RANK_BUCKETS = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize rows into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    one token. A document longer than ``capacity`` is split into chunks of that length plus a
    remainder. ``ids`` holds little-endian uint32 values. Duplicate rows and rows with a null id are
    chunked like any other, extra columns are ignored, and empty input gives an empty result.

    Long texts are fed to a ``.json`` tokenizer in slices, whether or not they contain whitespace,
    so memory is needed only for the text and its token ids.
    """
    end_token = np.array(end_id, ID).tobytes()
    chunk_bytes = capacity * ID.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = batch_encoder(vocabulary)
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
                encoded = [
                    ids + end_token
                    for ids in encode(batch["text"][row_slice].to_pylist())
                ]
                row_indices, chunk_indices, chunks = zip(
                    *(
                        (
                            row_idx,
                            start // chunk_bytes,
                            ids[start : start + chunk_bytes],
                        )
                        for row_idx, ids in enumerate(encoded, row_slice.start)
                        for start in range(0, len(ids), chunk_bytes)
                    )
                )
                doc_ids = batch["doc_id"].take(list(row_indices))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "piece": chunk_indices, "ids": chunks}
                )
        release_arrow_memory()

    texts = docs.select(
        docs[id_col].alias("doc_id"), encode_utf8(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches, f"doc_id {id_type}, piece long, ids binary"
    ).select(
        "doc_id",
        col("piece").cast("int").alias("piece"),
        (col("piece") * capacity).alias("start"),
        (octet_length("ids") / ID.itemsize).cast("long").alias("length"),
        "ids",
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _join_lookup(
    df: DataFrame, column_names: Sequence[str], entries: Iterable[Sequence[int]]
) -> DataFrame:
    """Broadcast-join a lookup table of ``entries`` on the columns it shares with ``df``.

    The number of entries is bounded by the sequence capacity and ``RANK_BUCKETS``.
    """
    columns = np.array(list(entries), np.int64).reshape(-1, len(column_names)).T
    lookup = df.sparkSession.createDataFrame(
        pa.table(list(columns), list(column_names))
    )
    return df.join(
        broadcast(lookup), [name for name in column_names if name in df.columns]
    )


def _with_length_rank(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``rank``, a 0-based row number over the materialized rows in ascending length order.

    Lengths can be heavily skewed, so each length is salted into enough hash buckets to keep each
    bucket to about ``1 / RANK_BUCKETS`` of all rows. Identical rows would hash to the same bucket,
    so the few with more copies than the target bucket size are salted by stored position instead.
    """
    bucket_size = sum(histogram.values()) // RANK_BUCKETS + 1
    content_hash = col("content")
    hot_keys = (
        df.groupBy(content_hash).count().filter(col("count") > bucket_size).collect()
    )
    is_hot_key = content_hash.isin([key for key, _ in hot_keys])
    salt = when(is_hot_key, xxhash64("position")).otherwise(content_hash)
    buckets_per_length = (
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    )
    bucketed = _join_lookup(df, ["length", "buckets"], buckets_per_length).select(
        "row", "length", pmod(salt, "buckets").alias("bucket")
    )
    row_counts = sorted(bucketed.groupBy("length", "bucket").count().collect())
    offsets = sizes_to_offsets([count for _, _, count in row_counts])
    bucket_offsets = (
        (length, bucket, offset)
        for (length, bucket, _), offset in zip(row_counts, offsets)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row")
    )
    return _join_lookup(
        bucketed, ["length", "bucket", "before"], bucket_offsets
    ).select("row", "length", (col("before") + row_number - 1).alias("rank"))


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    slot, including duplicates. Ties on length are broken by row content, so the result does not
    depend on input order or partitioning. All columns are preserved, but existing ``sequence_id``
    and ``offset`` columns are overwritten. Empty input gives an empty result.
    """
    payload = chunks.drop("sequence_id", "offset")
    annotated = payload.select(
        struct("*").alias("row"),
        col("length").cast("long").alias("length"),
        xxhash64("*").alias("content"),
        monotonically_increasing_id().alias("position"),
    )
    rows = materialize_to_parquet(annotated, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = sorted(pack_length_histogram(histogram, capacity))
    first_ranks = sizes_to_offsets(
        [placement.bins * placement.per_bin for placement in placements]
    )
    entries = (
        (*placement, first_rank)
        for placement, first_rank in zip(placements, first_ranks)
    )
    slot = col("rank") - col("first_rank")
    per_bin = col("per_bin")
    return (
        _join_lookup(
            _with_length_rank(rows, histogram),
            [*Placement._fields, "first_rank"],
            entries,
        )
        .filter((slot >= 0) & (slot < col("bins") * per_bin))
        .select(
            "row.*",
            (col("first_bin") + _integer_divide(slot, per_bin)).alias("sequence_id"),
            (col("first_offset") + slot % per_bin * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id``, its concatenated ``ids`` and its chunk ``offsets`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select("sequence_id", ids, "pieces.offset").toDF(
        "sequence_id", "ids", "offsets"
    )
