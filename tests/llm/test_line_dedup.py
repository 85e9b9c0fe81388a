import hashlib
import random
from collections import defaultdict

import pytest

from formcast.llm import queries
from formcast.llm.line_dedup import LineDeduplicator
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose

# Synthetic lines covering edge cases in length, letter case and whitespace.
LINES = ["Accept all cookies", " accept ALL cookies\r", "\x0bACCEPT all cookies\t", ""]
LINES += ["accept  all cookies", " Accept all cookies", "nine char", "  ten  chars "]
LINES += [
    "ÉÉÉÉÉÉÉÉÉÉ",
    "éééééééééé",
    "ÉÉÉÉÉÉÉÉÉ",
    "😀" * 9,
    "😀" * 10,
    "Ünder WAY x",
    "Ünder way X",
]


def brute_force(rows, deduplicator=LineDeduplicator()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        if (
            doc_id is None
            or len(normalize(line)) < deduplicator.min_chars
            or len(doc_ids) < deduplicator.min_documents
        ):
            return True
        return deduplicator.keep_first and doc_id == min(doc_ids)

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


def shared_lines():
    rng = random.Random(0)
    doc_lines = (
        rng.choices([*LINES, prose(i, 9)], k=rng.randint(1, 7)) for i in range(80)
    )
    rows = [(50 - i, "\n".join(lines)) for i, lines in enumerate(doc_lines)]
    return [
        *rows,
        *make_edge_case_documents(),
        (None, LINES[0]),
        (2000, LINES[0]),
        *[(99, LINES[1])] * 3,
    ]


def outcome(deduped_df):
    return sort_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "rule",
    [
        LineDeduplicator(),
        LineDeduplicator(hot_keys=5),
        LineDeduplicator(0, 20, keep_first=False, hot_keys=1),
    ],
    ids=["all keys hot", "one key hot", "no key hot"],
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, rule):
    docs = frame(spark, shared_lines())
    deduped_df = rule.deduplicate(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert outcome(deduped_df) == sort_rows(brute_force(shared_lines(), rule))


@pytest.mark.background
def test_input_columns_do_not_collide_with_internal_columns(spark):
    column_names = "row places lines line key place high doc_id n_lines".split()
    schema = ", ".join(
        ["name string", "body string", *(f"{name} int" for name in column_names)]
    )
    rows = [(name, f"{LINES[0]}\n{name}", *range(len(column_names))) for name in "ab"]
    deduped_df = LineDeduplicator().deduplicate(
        frame(spark, rows, schema), "name", "body"
    )
    assert sort_rows(
        deduped_df.select("body", "places", "doc_id", "n_lines").collect()
    ) == [
        (f"{LINES[0]}\na", 1, 7, 2),
        ("b", 1, 7, 2),
    ]


@pytest.mark.background
def test_drops_100k_duplicate_lines_from_one_document(spark):
    lines = [f"numbered line {i}" for i in range(200_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    assert outcome(LineDeduplicator().deduplicate(frame(spark, rows))) == [
        (1, rows[0][1], 100_000, 0),
        (2, "\n".join(lines[1::2]), 200_000, 100_000),
    ]


@pytest.mark.background
def test_empty_input_returns_no_rows(spark):
    assert LineDeduplicator().deduplicate(frame(spark, [])).collect() == []


@pytest.mark.background
def test_report_matches_brute_force_on_sample_documents(spark, medium_tables):
    rows = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, *counts, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *counts in brute_force(rows)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert sort_rows(
        queries.deduplicated_lines(spark, medium_tables).collect()
    ) == sort_rows(expected)
