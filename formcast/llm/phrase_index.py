"""A positional inverted index of a corpus in Parquet, with exact phrase and proximity search.

The index is partitioned by document: each *segment* covers a few megabytes of text and holds one
posting list per term. Building it needs no shuffle, and posting lists do not grow with the corpus,
even for very common terms. A search scans the index once, regardless of the number of phrases, and
shuffles only the posting lists of the query terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from formcast.llm.arrays import expand_ranges
from formcast.llm.postings import (
    Segment,
    delta_encode_postings,
    build_posting_lists,
    merge_overlaps,
)
from formcast.llm.texts import (
    split_normalized_words,
    release_arrow_memory,
    slices_by_bytes,
    encode_utf8,
)
from formcast.llm.verdicts import text_hash
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.skew import broadcast_if_small
from formcast.sources.storage import resolve_arrow_path, qualify_path, new_scratch_path

SEGMENT_BYTES = 8 * 2**20
BLOCK_BYTES = 2 * 2**20

# Each row is either a posting list or a document. The empty term's posting list stores document
# boundaries. Both row types come from one write, so a task retry cannot make them inconsistent.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.binary(),
        "document": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_words": pa.int64(),
    }
)
DOCUMENT_KEY = ["segment", "document"]


def _build_index_batch(segment_id: int, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment_id)
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in _INDEX_SCHEMA],
        _INDEX_SCHEMA,
    )


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, codes, offsets = split_normalized_words(docs["text"].to_pylist())[:3]
    yield _build_index_batch(
        segment_id,
        document=np.arange(len(docs)),
        doc_id=docs["doc_id"],
        text_hash=docs["text_hash"],
        n_words=np.diff(offsets),
    )
    yield _build_index_batch(
        segment_id, term=[b""], positions=delta_encode_postings(offsets, [len(offsets)])
    )
    yield _build_index_batch(
        segment_id, term=terms.cast(pa.binary()), positions=build_posting_lists(codes)
    )


def _build_phrase_windows(
    codes: np.ndarray, offsets: np.ndarray, window: int | None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group windows by length into (phrase indices, term matrix) pairs with one row per window."""
    sizes = np.diff(offsets)
    lengths = sizes if window is None else np.minimum(sizes, window)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        phrase_indices = np.flatnonzero(lengths == length)
        range_indices, starts = expand_ranges(
            offsets[phrase_indices], sizes[phrase_indices] - length + 1
        )
        groups.append(
            (phrase_indices[range_indices], codes[starts[:, None] + np.arange(length)])
        )
    return groups


def _search_segment(
    segment: Segment, windows: list, slop: int, merge: bool
) -> np.ndarray:
    """Return matches as (phrase, start, end) rows, with positions relative to the segment."""
    results = np.empty((0, 3), np.int64)
    for phrase_indices, terms in windows:
        for matches in segment.matches(terms, slop):
            matches[:, 0] = phrase_indices[matches[:, 0]]
            results = np.concatenate([results, matches])
            results = merge_overlaps(results) if merge else results
    return results


def _write_blocks(phrases: DataFrame, block_bytes: int, output_dir: str) -> DataFrame:
    """Tokenize the phrases, write one Parquet file per block, and return all their terms."""

    def tokenize_block(block: pa.Table) -> pa.Table:
        terms, codes, offsets, _ = split_normalized_words(block["text"].to_pylist())
        arrays = (
            block["phrase_id"].combine_chunks(),
            terms.cast(pa.binary()),
            codes,
            offsets,
        )
        columns = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
        return pa.table(columns, ["ids", "terms", "codes", "offsets"])

    (total_bytes,) = phrases.agg(F.sum(octet_length("text") + 8)).first()
    block_id = pmod(
        xxhash64("phrase_id", "text"), lit((total_bytes or 0) // block_bytes + 1)
    )
    id_type = phrases.schema["phrase_id"].dataType.simpleString()
    schema = f"ids array<{id_type}>, terms array<binary>, codes array<int>, offsets array<long>"
    blocks = (
        phrases.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(tokenize_block, schema)
    )
    blocks.write.option("maxRecordsPerFile", 1).parquet(output_dir)
    return (
        phrases.sparkSession.read.schema(schema)
        .parquet(output_dir)
        .select(explode("terms"))
    )


def _read_blocks(blocks_path: str) -> Iterator[list[pa.Array]]:
    """Yield the ids, terms, codes and offsets of each block in turn. Runs inside a Spark task."""
    fs, directory = resolve_arrow_path(blocks_path)
    for file_info in fs.get_file_info(FileSelector(directory)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=fs) as parquet_file:
                for block in zip(*parquet_file.read(use_threads=False).columns):
                    yield [cell.values for cell in block]


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted phrase index. Words are runs of ASCII alphanumeric and non-ASCII characters,
    with ASCII letters lowercased."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word of every row and write the index to the new directory ``path``.

        Each row is a separate document, even if its integer id is null or duplicated. A null
        text has no words, a text is never split across segments, extra columns are ignored,
        and empty input gives an empty index.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for row_slice in slices_by_bytes(batch["text"], segment_bytes):
                    yield from _index_segment(next(segment_ids), batch[row_slice])
            release_arrow_memory()

        texts = docs.select(
            docs[id_col].cast("long").alias("doc_id"),
            text_hash(text_col),
            encode_utf8(text_col).alias("text"),
        )
        index_df = texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
        index_df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.path
        )

    def documents(self) -> DataFrame:
        """Return ``segment``, ``document``, ``doc_id``, ``text_hash``, ``n_words`` per document."""
        document_rows = self._rows().where(isnotnull("document"))
        return document_rows.select(*DOCUMENT_KEY, "doc_id", "text_hash", "n_words")

    def search(
        self, phrases: DataFrame, slop: int = 0, window: int | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``phrase_id``, ``start`` and ``end`` of all matches; see ``locate``."""
        matches = self.locate(phrases, slop, window).join(
            self.documents(), DOCUMENT_KEY
        )
        return matches.select("doc_id", "phrase_id", "start", "end")

    def locate(
        self,
        phrases: DataFrame,
        slop: int = 0,
        window: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``segment``, ``document``, ``phrase_id``, ``start`` and ``end`` of all matches.

        ``phrases`` has two columns, an id and a text. A phrase matches wherever its words appear
        in order, with at most ``slop`` intervening words in total. ``start`` is a 0-based word
        offset and ``end`` is exclusive. With ``window``, longer phrases are searched as n-grams of
        that many words instead, and a phrase's overlapping matches are merged into one span.

        Duplicate phrases count once, and phrases that are null or have no words match nothing.
        There is no limit on the number of phrases: they are written to shared storage in blocks of
        about ``block_bytes``, and each task decodes a segment once and streams the blocks against it.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError(
                "slop must not be negative, and a window needs at least one word"
            )
        queries = phrases.toDF("phrase_id", "text")
        distinct_queries = queries.withColumn("text", encode_utf8("text")).distinct()
        blocks_path = qualify_path(self.spark, new_scratch_path(self.spark, "phrases"))
        terms = _write_blocks(distinct_queries, block_bytes, blocks_path).union(
            self.spark.sql("SELECT X''")
        )

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            postings = pa.Table.from_batches(batches)
            segment_terms = postings["term"].combine_chunks()
            term_ids = np.arange(len(postings))
            # Move the document boundary list to the last term id, freeing its id for missing terms.
            missing_term_id = segment_terms.index(b"").as_py()
            term_ids[missing_term_id] = len(postings)
            segment = Segment(
                term_ids, postings["positions"].to_pylist(), len(postings)
            )
            for phrase_ids, block_terms, codes, offsets in _read_blocks(blocks_path):
                remapped_codes = (
                    pc.index_in(block_terms, segment_terms)
                    .fill_null(missing_term_id)
                    .take(codes)
                )
                windows = _build_phrase_windows(
                    remapped_codes.to_numpy(), offsets.to_numpy(), window
                )
                phrase_indices, starts, ends = _search_segment(
                    segment, windows, slop, merge=window is not None
                ).T
                doc_indices = segment.document_at(starts)
                yield pa.record_batch(
                    {
                        "segment": pa.repeat(
                            postings["segment"][0], len(phrase_indices)
                        ),
                        "document": doc_indices,
                        "phrase_id": phrase_ids.take(phrase_indices),
                        "start": starts - segment.boundaries[doc_indices],
                        "end": ends - segment.boundaries[doc_indices],
                    }
                )

        query_terms = broadcast_if_small(terms.toDF("term").distinct())
        postings_df = (
            self._rows()
            .join(query_terms, "term")
            .select("segment", "term", "positions")
        )
        id_type = queries.schema["phrase_id"].dataType.simpleString()
        schema = (
            f"segment long, document long, phrase_id {id_type}, start long, end long"
        )
        return checkpoint_rows(
            postings_df.groupBy("segment").applyInArrow(search_segment, schema)
        )
