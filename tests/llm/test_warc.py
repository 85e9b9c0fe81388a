"""WARC archive tests. All pages are synthetic, and some deliberately mimic WARC records."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from formcast.llm import queries
from formcast.llm.seekable import SeekableReader, SeekableWriter
from formcast.llm.warc import WarcArchive
from tests.llm.made_up import sort_rows, frame, prose

PAGES_SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/"


def build_bundle(*frames):
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, level=3)
    for content in frames:
        writer.add_frame(content)
    writer.finish()
    return stream.getvalue().to_pybytes()


def decompress_bundle(bundle):
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(bundle), read_across_frames=True
    )
    return reader.read()


def test_bundle_is_valid_zstandard_with_trailing_seek_table():
    bundle = build_bundle(b"first", b"second" * 100)
    assert decompress_bundle(bundle) == b"first" + b"second" * 100
    assert bundle[-9:] == b"\x02\x00\x00\x00\x80\xb1\xea\x92\x8f"
    magic, size, compressed_1, raw_1, _, compressed_2, raw_2, _ = struct.unpack(
        "<8I", bundle[-41:-9]
    )
    assert (magic, size, raw_1, raw_2) == (0x184D2A5E, 33, 5, 600)
    assert compressed_1 + compressed_2 == len(bundle) - 41


def test_corruption_is_detected_and_isolated_to_its_frame():
    bundle = bytearray(build_bundle(b"first", b"second"))
    bundle[10] ^= 1
    reader = SeekableReader(pa.BufferReader(bytes(bundle)))
    assert reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="frame 0"):
        reader.frame(0)
    for truncated in (bundle[:-3], bundle[:2]):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(bytes(truncated)))


def test_edge_case_pages_round_trip_and_support_index_lookup(spark, folder):
    rows = [(i, f"{URL}{i}", prose(i, 50, "bb")) for i in range(40)]
    rows += [(i, f"{URL}{i}", "<p>copied</p>") for i in range(100, 400)]
    rows += [
        (500, None, None),
        (501, URL, ""),
        (None, "", "unnamed"),
        (502, URL, "x" * 3_000_000),
    ]
    rows += [(503, f"{URL}é", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00")] * 2
    warc_date = datetime(2025, 5, 1, tzinfo=UTC)
    pages = frame(
        spark, [*rows, (504, f"{URL}a\r\nPage-ID: 1", "injected")], PAGES_SCHEMA
    )
    archive = WarcArchive.write(
        pages, folder, warc_date, frame_bytes=2000, bundle_frames=4
    )
    # Simulate a partial file left behind by a failed task attempt.
    Path(folder, "bundles", "000000-lost-0.warc.zst").write_bytes(b"cut off")

    records = archive.records().collect()
    by_id = {record.record_id: record for record in records}
    restored = [
        (r.page_id, r.url, by_id[r.refers_to or r.record_id].payload) for r in records
    ]
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    assert sort_rows(restored) == sort_rows(
        [*expected, (504, f"{URL}a%0D%0APage-ID:%201", b"injected")]
    )
    revisits = {r.page_id: by_id[r.refers_to].page_id for r in records if r.refers_to}
    assert revisits == {500: 501, **dict.fromkeys(range(100, 399), 399)}

    index = archive.index()
    entry = index.filter("page_id = 17").first()
    with pa.OSFile(f"{folder}/bundles/{entry.bundle}") as file:
        record = SeekableReader(file).frame(entry.frame)[entry.offset :][: entry.length]
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <%b>\r\n"
        b"WARC-Date: 2025-05-01T00:00:00Z\r\n" % entry.record_id.encode()
    )
    assert record.endswith(rows[17][2].encode() + b"\r\n\r\n")
    lookup_df = index.filter("page_id IN (3, 17, 250, 503)")
    assert sort_rows(archive.fetch(lookup_df).collect()) == sort_rows(
        by_id[r.record_id] for r in lookup_df.collect()
    )


def test_small_payloads_can_skip_deduplication_and_archive_is_never_overwritten(
    spark, folder
):
    pages = frame(
        spark,
        [(1, URL, "ab"), (2, URL, "ab"), (3, URL, "abc"), (4, URL, "abc")],
        PAGES_SCHEMA,
    )
    archive = WarcArchive.write(pages, folder, min_revisit_bytes=3)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        WarcArchive.write(pages, folder)
    record_types = dict(archive.records().select("page_id", "record_type").collect())
    assert record_types == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_empty_input_writes_empty_archive(spark, folder):
    assert (
        WarcArchive.write(frame(spark, [], PAGES_SCHEMA), folder).records().collect()
        == []
    )


@pytest.mark.background
def test_archived_pages_report_matches_reference_digests(spark, medium_tables):
    pages = queries.read_table(spark, medium_tables, "pages").collect()
    payloads = {page.page_id: (page.html or "").encode() for page in pages}
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = []
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert sort_rows(
        queries.archived_pages(spark, medium_tables).collect()
    ) == sort_rows(expected)
