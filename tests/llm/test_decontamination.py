import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.arrays import sizes_to_offsets
from formcast.llm.decontamination import detect_contamination, decontaminate
from formcast.llm.phrase_index import PhraseIndex
from formcast.llm.postings import Segment, delta_encode_postings, build_posting_lists
from formcast.sources.storage import new_scratch_path
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan(words, phrase, slop):
    """Yield a phrase's (start, end) spans by scanning forward from each occurrence of its first word."""
    for start in range(len(words) if phrase else 0):
        remaining = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((i for i, word in remaining if word == term), None) for term in phrase
        ]
        if positions[0] == start and None not in positions:
            yield start, positions[-1] + 1


def brute_force(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for offset in range(max(len(item_words) - 12, 1)):
            for start, end in scan(words, item_words[offset : offset + 13], 0):
                matched_positions.update(range(start, end))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def build_index(spark, rows, **options):
    return PhraseIndex.build(
        frame(spark, rows), new_scratch_path(spark, "index"), **options
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_posting_list_intersection_matches_linear_scan(docs, phrase, slop):
    terms, codes = np.unique(
        np.array([w for doc in docs for w in doc], int), return_inverse=True
    )
    offsets = sizes_to_offsets(list(map(len, docs)))
    posting_lists = (
        build_posting_lists(codes).to_pylist()
        + delta_encode_postings(offsets, [len(offsets)]).to_pylist()
    )
    match_batches = Segment(np.append(terms, 4), posting_lists, 4).matches(
        np.array([phrase]), slop
    )
    expected = [
        [0, offset + start, offset + end]
        for doc, offset in zip(docs, offsets)
        for start, end in scan(doc, phrase, slop)
    ]
    assert [match for batch in match_batches for match in batch.tolist()] == expected


@pytest.mark.background
def test_persisted_index_supports_phrase_and_proximity_search(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["A", "b,", "é", "4"], k=40))) for i in range(30)]
    phrases = [
        ("one", "a b é"),
        ("two", "4-4 4"),
        ("absent", "a zebra"),
        ("none", None),
    ]
    index = PhraseIndex(spark, build_index(spark, rows, segment_bytes=300).path)
    for slop in (0, 2):
        matches_df = index.search(
            spark.createDataFrame(phrases, "name string, words string"), slop
        )
        assert sort_rows(matches_df.collect()) == sort_rows(
            (doc_id, name, *span)
            for doc_id, text in rows
            for name, phrase in phrases
            for span in scan(split_words(text), split_words(phrase), slop)
        )


@pytest.mark.background
def test_locate_finds_all_matches_across_multiple_phrase_blocks(spark):
    index = build_index(spark, [(i, prose(i, 30)) for i in range(8)])
    phrases = spark.createDataFrame([(i, prose(i, 20)) for i in range(8)], ITEMS_SCHEMA)
    spans = index.locate(phrases, window=13, block_bytes=500).select(
        "phrase_id", "start", "end"
    )
    assert sort_rows(spans.collect()) == [(i, 0, 20) for i in range(8)]


@pytest.mark.background
def test_contamination_matches_brute_force_on_edge_cases(spark):
    long_item = prose("long", 30)
    short_item = "a short item"
    ngram = " ".join(long_item.split()[3:16])
    items = [
        (10, long_item),
        (10, long_item),
        (9, f"{ngram} more"),
        (2, short_item),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "an item without id"), (5, "same " * 20)]
    rows = [
        *make_edge_case_documents(),
        (
            1,
            f"{prose(1, 50)} {long_item.upper().replace(' ', ', ')} {short_item} {short_item}",
        ),
        (2, f"{ngram} {prose(2, 247)}"),
        (3, f"{ngram} {prose(3, 248)}"),
        (4, " ".join(long_item.split()[:12])),
        (5, "ends with a short"),
        (6, "item, then an item without id"),
        (7, f"{prose(7, 5000)} {long_item}"),
    ]
    report = detect_contamination(
        build_index(spark, rows, segment_bytes=2000), frame(spark, items, ITEMS_SCHEMA)
    )
    actual = report.drop("text_hash").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )
    assert {row.doc_id for row in actual if row.contaminated} == {1, 2, 6, 1008}


@pytest.mark.background
def test_only_contaminated_rows_are_removed(spark):
    docs = frame(
        spark,
        [
            *make_edge_case_documents(),
            (2000, prose("item", 20)),
            (None, prose("item", 15)),
        ],
    )
    clean_df = decontaminate(docs, frame(spark, [(1, prose("item", 20))], ITEMS_SCHEMA))
    assert sort_rows(clean_df.collect()) == sort_rows(
        frame(spark, make_edge_case_documents()).collect()
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "rows, items", [([], [(1, "x")]), ([(1, "x")], []), ([(1, None)], [(1, "x")])]
)
def test_decontaminate_removes_nothing_for_empty_or_null_inputs(spark, rows, items):
    assert decontaminate(
        frame(spark, rows), frame(spark, items, ITEMS_SCHEMA)
    ).count() == len(rows)


def test_index_is_scanned_once_regardless_of_block_count(spark, monkeypatch):
    index = build_index(
        spark, [(i, prose(i, 30)) for i in range(60)], segment_bytes=2000
    )
    scan_calls = []
    index_rows = index._rows()
    monkeypatch.setattr(
        PhraseIndex, "_rows", lambda _: scan_calls.append(1) or index_rows
    )
    phrases = spark.createDataFrame(
        [(i, prose(i, 20)) for i in range(30, 90)], ITEMS_SCHEMA
    )
    spans = index.locate(phrases, window=13, block_bytes=300).select(
        "phrase_id", "start", "end"
    )
    assert (
        sort_rows(spans.collect()) == [(i, 0, 20) for i in range(30, 60)]
        and len(scan_calls) == 1
    )


@pytest.mark.background
def test_contamination_report_matches_ngram_lookup_on_medium_tables(
    spark, medium_tables
):
    item_ids_by_ngram = defaultdict(set)
    for item in queries.read_table(spark, medium_tables, "benchmark").collect():
        words = split_words(item.text)
        for offset in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[offset : offset + 13])].add(str(item.item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    expected = []
    for doc in queries.read_table(spark, medium_tables, "documents").collect():
        words, matched_positions, matched_ids = split_words(doc.text), set(), set()
        for start, end in (
            (i, i + size) for size in ngram_sizes for i in range(len(words) - size + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected.append(
            (
                doc.doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                is_contaminated,
            )
        )
    assert sort_rows(
        queries.benchmark_contamination(spark, medium_tables).collect()
    ) == sort_rows(expected)
