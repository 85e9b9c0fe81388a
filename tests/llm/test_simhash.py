import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.components import connected_components, build_spanning_stars
from formcast.llm.hamming import find_near_duplicate_edges
from formcast.llm.simhash import SimHash, simhash
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s, seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_near_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def least_reachable(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = least_reachable(find_near_pairs({value for _, value in fingerprints}, 4))
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(roots.get(value, value), doc_id)
    return [
        (doc_id, value, min_doc_ids.get(roots.get(value, value)))
        for doc_id, value in fingerprints
    ]


@settings(deadline=None)
@given(st.text(st.sampled_from("aB É\t\n\x0b\x1c ."), max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 4, 42) == to_signed_int64(reference_fingerprint(text))


def test_shingles_span_chunk_boundaries_in_long_texts():
    for text in (
        prose(0, 200_000),
        (" " * 2**20).join("abcdef"),
        (" " * 2**20).join("abc"),
    ):
        assert simhash(text.encode(), 4, 42) == to_signed_int64(
            reference_fingerprint(text)
        )


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_spanning_stars_preserve_connected_components(edges):
    stars = dict(
        build_spanning_stars(np.array(edges, np.int64).reshape(-1, 2)).tolist()
    )
    assert stars == {
        node: root for node, root in least_reachable(edges).items() if node != root
    }


@pytest.mark.background
def test_connected_components_of_long_chain_and_large_star(spark):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[99], n) for n in nodes[100:]),
        (999, 999),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        least_reachable(edges).items()
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "radius, shard_variants", [(4, 2**21), (4, 20), (3, 9000), (1, 70), (0, 9)]
)
def test_ball_hashing_yields_same_components_as_all_pairs_comparison(
    spark, radius, shard_variants
):
    rng, values = random.Random(radius), set()
    pair_clusters = [(rng.getrandbits(64), 2) for _ in range(300)]
    for centre, cluster_size in [(0, 200), (2**64 - 1, 20), *pair_clusters]:
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            values.add(to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius, shard_variants).collect()
    assert least_reachable(edges) == least_reachable(find_near_pairs(values, radius))


@pytest.mark.background
def test_groups_match_brute_force_on_edge_cases(spark):
    base = prose("base", 2000)
    rows = [
        *make_edge_case_documents(),
        *((i, f"{base} {prose(i, i)}") for i in range(60, 5, -1)),
    ]
    rows += [(i, prose("copy", 40).upper()) for i in range(100, 400)] + [
        (None, prose("copy", 40))
    ]
    groups = SimHash().groups(frame(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(brute_force(rows))
    assert len({value for _, value, component in actual if component == 6}) > 5


@pytest.mark.background
def test_deduplicate_keeps_one_row_per_group(spark):
    base = prose("base", 2000)
    docs = frame(
        spark,
        [*make_edge_case_documents(), (7, base), (5, f"{base} more"), (None, base)],
    )
    deduped_df = SimHash().deduplicate(docs)
    expected = {*make_edge_case_documents(), (5, f"{base} more")} - {
        (1001, ""),
        (1002, " \t\n "),
    }
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.background
def test_empty_input_returns_no_rows(spark):
    assert SimHash().deduplicate(frame(spark, [])).collect() == []


@pytest.mark.background
def test_report_matches_brute_force_on_sample_documents(spark, medium_tables):
    docs = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, f"{value:016x}", component) for i, value, component in brute_force(docs)
    ]
    assert sort_rows(
        queries.near_duplicate_groups(spark, medium_tables).collect()
    ) == sort_rows(expected)
