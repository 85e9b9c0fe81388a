import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.minimizers import find_minimizers
from formcast.llm.periodic_runs import PeriodicRunDetector, build_run_report
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words, min_words=24, min_repeats=3):
    """Return (start, length, period) for every run by checking each period at each position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01{%d,}" % min_matches, match_mask):
            run = words[match.start() : match.end() + period]
            if not any(
                run[shorter_period:] == run[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def reference_report(doc_id, words):
    runs = brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapse_runs(words, runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def assert_matches_brute_force(texts, **detector_kwargs):
    results = PeriodicRunDetector(**detector_kwargs).analyse(
        [" ".join(words).encode() for words in texts]
    )
    for words, result in zip(texts, results.to_pylist(), strict=True):
        runs = brute_force(words, **detector_kwargs)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert result["collapsed"].decode() == collapse_runs(words, runs)
        assert result["n_words"] == len(words)


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 9))
    unit = make_nested_repeats(rng, depth - 1) + rng.choices("abc", k=rng.randint(0, 3))
    length = int(len(unit) * rng.uniform(1.5, 4.5))
    return rng.choices("abc", k=rng.randint(0, 3)) + (unit * 5)[:length]


@given(st.lists(st.integers(0, 5), min_size=9, max_size=60), st.integers(1, 9))
def test_minimizers_are_the_leftmost_minima_of_all_windows(values, window):
    starts = range(len(values) - window + 1)
    expected = sorted(
        {start + int(np.argmin(values[start : start + window])) for start in starts}
    )
    assert (
        find_minimizers(np.array(values, np.uint64) << np.uint64(40), window).tolist()
        == expected
    )


def test_detects_each_period_at_minimum_run_length_but_not_below():
    rng, texts = random.Random(0), []
    for period in [*range(1, 140), 199, 200, 201, 300, 301, 302, 453, 454, 1000]:
        unit, length = [f"w{rng.random()}" for _ in range(period)], max(24, 3 * period)
        prefix = ["x", "y", "z"][: rng.randint(0, 3)]
        texts += [
            prefix + (unit * 24)[: length - n_missing] + prefix[1:]
            for n_missing in (0, 1)
        ]
    assert_matches_brute_force(texts)
    assert [len(brute_force(words)) for words in texts[-2:]] == [1, 0]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**9), st.sampled_from([(24, 3), (1, 3), (100, 4)]))
def test_nested_and_overlapping_runs_match_brute_force(seed, thresholds):
    rng = random.Random(seed)
    texts = [make_nested_repeats(rng, rng.randint(0, 5)) for _ in range(4)]
    assert_matches_brute_force(
        [*texts, [], texts[0]], min_words=thresholds[0], min_repeats=thresholds[1]
    )


def test_highly_repetitive_and_hash_adversarial_sequences_match_brute_force():
    fibonacci, thue_morse = ["a"], [str(i.bit_count() % 2) for i in range(4096)]
    while len(fibonacci) < 4000:
        fibonacci = [new for old in fibonacci for new in ("ab" if old == "a" else "a")]
    assert_matches_brute_force(
        [fibonacci, thue_morse * 3, (["a"] * 50 + ["b"]) * 7, ["a"] * 5000]
    )


def test_duplicate_texts_in_one_batch_do_not_form_a_run():
    results = PeriodicRunDetector().analyse([prose(0, 30).encode()] * 9)
    assert results.field("runs").to_pylist() == [[]] * 9


def test_detects_period_of_100k_words():
    unit = " ".join(map(str, range(100_000)))
    (result,) = (
        PeriodicRunDetector()
        .analyse([f"lead {unit}\n{unit}\t{unit} 0 end".encode()])
        .to_pylist()
    )
    assert result["runs"] == [{"start": 1, "length": 300_001, "period": 100_000}]
    assert result["collapsed"].decode() == f"lead {unit} end"


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        PeriodicRunDetector(min_repeats=2)


@pytest.mark.background
def test_report_matches_brute_force_on_edge_cases_and_tied_runs(spark):
    tied_runs_text = (
        "a b c d e f g h " * 3
        + "x "
        + " ".join("ijklmnopqr" * 3)
        + " y "
        + "Go go " * 11
    )
    rows = [
        *make_edge_case_documents(),
        (1, tied_runs_text),
        (2, "p q\x0b" * 30),
        (3, prose(3, 40) + " la" * 25),
    ]
    report = build_run_report(
        PeriodicRunDetector().detect(frame(spark, rows))
    ).collect()
    assert sort_rows(report) == sort_rows(
        reference_report(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert [row[1:6] for row in report if row.doc_id == 1] == [(2, 0, 24, 8, 3000)]
    assert (
        build_run_report(PeriodicRunDetector().detect(frame(spark, []))).collect() == []
    )


@pytest.mark.background
def test_report_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = queries.read_table(spark, small_tables, "documents")
    expected = [
        reference_report(doc.doc_id, split_words(doc.text)) for doc in docs.collect()
    ]
    assert sort_rows(
        build_run_report(PeriodicRunDetector().detect(docs)).collect()
    ) == sort_rows(expected)
