"""Store web pages as WARC records in seekable Zstandard bundles, with payload deduplication.

Tasks group records into independent frames and write them to ``bundles/*.warc.zst``, each file
ending in a seek table. The Parquet table ``index`` maps every record id to its bundle, frame and
offset within the frame, so reading one record decompresses one frame.

Every task attempt writes its own files, and Spark commits the index rows of only one attempt.
The index is therefore the source of truth: bundles from uncommitted attempts are never read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from formcast.llm.seekable import SeekableReader, SeekableWriter
from formcast.llm.texts import BATCH_BYTES, slices_by_bytes, encode_utf8
from formcast.llm.verdicts import apply_verdicts
from formcast.llm.warc_records import (
    WarcRecord,
    parse_record,
    parse_records,
    record_id,
    serialize_record,
)
from formcast.operators.reuse import materialize_to_parquet
from formcast.operators.skew import join_summaries
from formcast.session import get_shuffle_partitions
from formcast.sources.storage import resolve_arrow_path, qualify_path

FRAME_BYTES = 2**20
FRAMES_PER_BUNDLE = 512

_FRAMES_PER_READ = 64
_MAX_HOT_PAYLOADS = 4096
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(WarcRecord._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema)


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the ``response`` that stores it.

    Duplicates are detected from ids and digests, so no payload is shuffled.
    """
    page_key = struct("page_id", "url")
    digests = materialize_to_parquet(
        pages.where(col("size") >= min_revisit_bytes).drop("payload"), "digests"
    )
    responses = digests.groupBy("sha1").agg(
        F.max(page_key).alias("response"), count("*").alias("n")
    )
    return (
        join_summaries(
            digests, responses.where("n > 1"), ["sha1"], "n", _MAX_HOT_PAYLOADS
        )
        .where(~page_key.eqNullSafe(col("response")))
        .select(
            col("page_id").alias("doc_id"),
            xxhash64("url").alias("at"),
            "sha1",
            "response",
        )
        .distinct()
    )


def _join_responses(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Left-join each page to the ``response`` it revisits, emptying the payload on a match."""
    same_page = pages["page_id"].eqNullSafe(revisits["doc_id"]) & (
        xxhash64("url") == col("at")
    )
    joined_df = pages.join(
        revisits, same_page & (pages["sha1"] == revisits["sha1"]), "left"
    )
    payload = when(isnull("response"), col("payload")).otherwise(lit(b""))
    return joined_df.select(pages["*"], "response").withColumn("payload", payload)


def _build_frames(
    batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each frame's content with the record id, page id, offset and length of its records."""
    content, entries = bytearray(), []
    for batch in batches:
        for batch_slice in slices_by_bytes(batch["payload"], BATCH_BYTES):
            for page in batch[batch_slice].to_pylist():
                response = page.pop("response")
                refers_to = response and record_id(**response, sha1=page["sha1"])
                record = serialize_record(**page, refers_to=refers_to, date=date)
                identifier = record_id(page["page_id"], page["url"], page["sha1"])
                entries.append((identifier, page["page_id"], len(content), len(record)))
                content += record
                if len(content) >= frame_bytes:
                    yield bytes(content), entries
                    content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in a directory that every executor can open with PyArrow."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_frames: int = FRAMES_PER_BUNDLE,
        level: int = 3,
    ) -> "WarcArchive":
        """Write a record for every row of ``page_id``, ``url`` and ``html`` to a new directory.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id, then the largest URL, becomes the response and the others become revisits;
        nulls sort first. Exact duplicate rows produce duplicate records with the same record id.
        Null HTML becomes an empty payload, and a payload is never split across frames. Spaces and
        control characters in a URL are percent-encoded. Extra columns are ignored, and an empty
        input gives an empty archive. Records are dated ``captured_at``, which defaults to now.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        bundles_uri = qualify_path(pages.sparkSession, f"{path}/bundles")

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_arrow_path(bundles_uri)
            context = TaskContext.get()
            frames = enumerate(_build_frames(batches, date, frame_bytes))
            for bundle_idx, frame_group in groupby(
                frames, lambda frame: frame[0] // bundle_frames
            ):
                bundle = f"{context.partitionId():06d}-{context.taskAttemptId()}-{bundle_idx}.warc.zst"
                fs.create_dir(folder)
                with fs.open_output_stream(
                    f"{folder}/{bundle}", compression=None
                ) as stream:
                    writer = SeekableWriter(stream, level)
                    for _, (content, entries) in frame_group:
                        frame = writer.add_frame(content)
                        yield _to_record_batch(
                            [(*e[:2], bundle, frame, *e[2:]) for e in entries],
                            _INDEX_SCHEMA,
                        )
                    writer.finish()

        def archive_pages(bucket_pages: DataFrame, revisits: DataFrame) -> DataFrame:
            joined_df = _join_responses(bucket_pages, revisits)
            return joined_df.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))

        normalized_df = pages.select(
            col("page_id").cast("long").alias("page_id"),
            make_valid_utf8("url").alias("url"),
            encode_utf8("html").alias("payload"),
        ).withColumns({"sha1": unhex(sha1("payload")), "size": octet_length("payload")})
        index_df = apply_verdicts(
            normalized_df,
            _find_revisits(normalized_df, min_revisit_bytes),
            archive_pages,
            "page_id",
        )
        index_df.write.parquet(f"{path}/index")
        return cls(pages.sparkSession, path)

    def index(self) -> DataFrame:
        """Read the index table.

        Columns: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
        """
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self) -> DataFrame:
        """Read all records via the bundles' seek tables, with the fields of ``WarcRecord``."""
        bundles_uri = qualify_path(self.spark, f"{self.path}/bundles")

        def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_arrow_path(bundles_uri)
            for bundle in (
                name for batch in batches for name in batch["bundle"].to_pylist()
            ):
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame in range(reader.frames):
                        yield _to_record_batch(
                            parse_records(reader.frame(frame)), _RECORD_SCHEMA
                        )

        bundles_df = self.index().where("frame = 0 AND offset = 0").select("bundle")
        repartitioned_df = bundles_df.repartition(get_shuffle_partitions(self.spark))
        return repartitioned_df.mapInArrow(
            read_bundles, from_arrow_schema(_RECORD_SCHEMA)
        )

    def fetch(self, keys_df: DataFrame, key: str = "record_id") -> DataFrame:
        """Look up records by ``record_id`` or ``page_id``, reading only their frames."""
        return self.read_at(self.index().join(keys_df.select(key), key, "left_semi"))

    def read_at(self, entries: DataFrame) -> DataFrame:
        """Read the record for each given ``index`` row. An invalid offset raises an error."""
        bundles_uri = qualify_path(self.spark, f"{self.path}/bundles")

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = resolve_arrow_path(bundles_uri)
            rows = (row for batch in batches for row in batch.to_pylist())
            for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                        content = reader.frame(frame)
                        records = [
                            parse_record(content, row["offset"])[0]
                            for row in frame_rows
                        ]
                        yield _to_record_batch(records, _RECORD_SCHEMA)

        frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
        return (
            entries.select("bundle", "frame", "offset")
            .repartition(get_shuffle_partitions(self.spark), "bundle", frame_bucket)
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))
        )
