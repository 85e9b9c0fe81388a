import random
import re

import pytest

from formcast.llm import queries
from formcast.llm.license_notices import NOTICES, STANDARD_NOTICES
from formcast.llm.licenses import MISS_PROBABILITY, LicenseScanner
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force(text):
    """Return the best containment score of each matching notice over all windows of the text."""
    words, scores = split_words(text), {}
    for notice_idx, (_, notice) in enumerate(NOTICES):
        notice_words = split_words(notice)
        width = min(5, len(notice_words))
        notice_shingles = [
            tuple(notice_words[i : i + width])
            for i in range(len(notice_words) - width + 1)
        ]
        window_size = next(
            2**power for power in range(20) if 2**power >= len(notice_shingles)
        )
        text_shingles, distinct = [
            tuple(words[i : i + width]) for i in range(len(words))
        ], set(notice_shingles)
        starts = [i for i, shingle in enumerate(text_shingles) if shingle in distinct]
        max_overlap = max(
            (
                len(distinct.intersection(text_shingles[i : i + window_size]))
                for i in starts
            ),
            default=0,
        )
        if 5 * max_overlap >= 4 * len(distinct):
            scores[notice_idx] = max_overlap / len(distinct)
    return scores


def corrupt_notice(notice, rng):
    words = notice.split()
    for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = ["madeup"]
    return " ".join(words)


def test_scan_matches_brute_force_on_intact_and_corrupted_notices_at_any_offset():
    rng = random.Random(1)
    notices = [notice for _, notice in NOTICES] + 12 * list(STANDARD_NOTICES.values())
    texts = [
        f"{prose(i, rng.randrange(300))}\n{corrupt_notice(notice, rng)} {prose(-i, rng.randrange(90))}"
        for i, notice in enumerate(notices)
    ]
    results = LicenseScanner().scan_batch([text.encode() for text in texts])
    scores = [
        {match["template"]: match["containment"] for match in matches}
        for matches in results
    ]
    assert scores == list(map(brute_force, texts))
    assert {} in scores and any(
        0.8 <= value < 1 for doc_scores in scores for value in doc_scores.values()
    )


def test_every_index_has_enough_bands_for_its_worst_case():
    indexes = LicenseScanner().indexes.values()
    assert all(index.collision_probability >= 1 - MISS_PROBABILITY for index in indexes)


def test_scattered_shingles_do_not_match():
    words = STANDARD_NOTICES["ISC"].split()
    fragments = [
        " ".join(words[start : start + 12]) for start in range(0, len(words), 8)
    ]
    assert LicenseScanner().scan_batch(
        [f" {prose(0, 80)} ".join(fragments).encode()]
    ) == [[]]


@pytest.mark.parametrize("name", STANDARD_NOTICES)
def test_exact_notice_supersedes_similar_licenses(name):
    (matches,) = LicenseScanner().scan_batch([STANDARD_NOTICES[name].encode()])
    assert [match["license"] for match in matches if not match["superseded"]] == [name]


def get_reported_licenses(*texts):
    results = LicenseScanner().scan_batch([text.encode() for text in texts])
    return [
        [m["license"] for m in matches if m["confirmed"] and not m["superseded"]]
        for matches in results
    ]


def test_detects_notices_with_unicode_punctuation_and_whitespace():
    rng = random.Random(2)
    delimiter_pairs = ["“”", "«»", "「。", "—…", "（）", "©™", "\ufeff\u200b", "😀•"]
    texts = [
        f"zü{pair[0]}{rng.choice('\u00a0\u2009\u3000\u2028').join(notice.split())}{pair[1]}漢"
        for _, notice in NOTICES
        for pair in delimiter_pairs
    ]
    assert get_reported_licenses(*texts) == [
        [name] for name, _ in NOTICES for _ in delimiter_pairs
    ]
    ((match,),) = LicenseScanner().scan_batch(
        [text := "É “All rights reserved”".encode()]
    )
    assert text[match["start"] : match["end"]] == b"All rights reserved"


@pytest.mark.parametrize(
    "text, names",
    [
        (STANDARD_NOTICES["LGPL-2.1"].replace("2.1", "3"), ["LGPL-3.0"]),
        (STANDARD_NOTICES["LGPL-2.1"].replace("2.1", "3.0"), ["LGPL-3.0"]),
        (STANDARD_NOTICES["GPL-2.0"].replace("2", "1"), []),
        ("Licensed under the GNU General Public License, version 2.1", []),
        ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: MIT-CMU", []),
        ("SPDX-License-Identifier: MIT\n0 warnings", ["MIT"]),
        ("SPDX-License-Identifier: BSD-3-Clause-Clear", []),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0"]),
    ],
)
def test_match_requires_exact_version_and_full_identifier(text, names):
    assert get_reported_licenses(text) == [names]


@pytest.mark.background
def test_scan_locates_notice_at_end_of_long_text_and_handles_edge_cases(spark):
    text = prose(0, 200_000, "bb") + " ALL rights,\nreserved."
    scanned = (
        LicenseScanner()
        .scan(frame(spark, [*make_edge_case_documents(), (1, text)]))
        .collect()
    )
    (match,) = [row for row in scanned if row.license]
    assert (match.doc_id, match.license, match.containment) == (
        1,
        "All-Rights-Reserved",
        1.0,
    )
    assert text.encode()[match.start : match.end] == b"ALL rights,\nreserved"
    assert sort_rows([r.doc_id] for r in scanned if not r.license) == sort_rows(
        r[:1] for r in make_edge_case_documents()
    )
    assert LicenseScanner().scan(frame(spark, [])).collect() == []
    assert LicenseScanner().scan(frame(spark, [(1, None)])).first().license is None


@pytest.mark.background
def test_report_matches_brute_force_on_sample_documents(spark, small_tables):
    docs = queries.read_table(spark, small_tables, "documents").collect()
    actual_df = (
        queries.license_matches(spark, small_tables)
        .dropna()
        .select("doc_id", "license")
    )
    scores = [
        (doc.doc_id, *match) for doc in docs for match in brute_force(doc.text).items()
    ]
    expected = {
        (doc_id, NOTICES[notice_idx][0])
        for doc_id, notice_idx, score in scores
        if score == 1
    }
    assert expected and sort_rows(actual_df.collect()) == sort_rows(expected)
