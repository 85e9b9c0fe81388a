from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from formcast.llm import queries
from formcast.llm.top_k import SortedLists, quantize, top_k
from tests.llm.made_up import sort_rows, frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SMALL_VECTORS = st.lists(st.integers(-2, 2), min_size=2, max_size=2)


def brute_force(query_id, query, candidates, k):
    scores = [
        (-sum(a * b for a, b in zip(query, v)), i)
        for i, v in candidates
        if i != query_id
    ]
    return [[query_id, i, -score] for score, i in sorted(scores)[:k]]


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 300), SMALL_VECTORS, st.integers(1, 12))
def test_early_termination_matches_brute_force_with_many_ties(size, query, k):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    vectors = rng.integers(-2, 3, (size, 2))
    actual = SortedLists(ids, vectors).top(5, np.array(query), k)
    assert actual.tolist() == brute_force(
        5, query, zip(ids.tolist(), vectors.tolist()), k
    )


def test_score_bound_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 1000, (8000, 3)).astype(np.int64)
    index = SortedLists(np.arange(8000), vectors)
    actual = index.top(-1, np.array([3, -2, 1]), 10)
    assert actual.tolist() == brute_force(
        -1, [3, -2, 1], enumerate(vectors.tolist()), 10
    )
    assert index.scored < 2000


@pytest.mark.background
@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 7, "block_rows": 5}])
def test_sharded_top_k_matches_brute_force_on_edge_cases(spark, sizes):
    vectors = np.random.default_rng(1).normal(size=(60, 4)).astype(np.float32).tolist()
    valid_rows = [
        *enumerate(vectors),
        (60, []),
        (63, [0.0] * 4),
        (66, [-0.0001]),
        (69, vectors[3]),
    ]
    valid_rows += (
        [(72, [9.0, 9.0])] * 3 + [(75, [0.0, 0.0, 9.0])] * 40 + [(78, [2.0**21, 0.0])]
    )
    invalid_rows = [(81, None), (84, [1.0, None]), (87, [nan]), (90, [-inf])]
    invalid_rows += [(None, [1.0])]
    quantized_df = quantize(frame(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA))
    quantized_rows = [
        (i, [floor(1024 * x) for x in vector]) for i, vector in valid_rows
    ]
    assert sort_rows(
        top_k(
            quantized_df.filter("vec_id % 3 = 0"), quantized_df, 10, **sizes
        ).collect()
    ) == sort_rows(
        (query_id, rank, *match[1:])
        for query_id, query in dict(quantized_rows).items()
        if query_id % 3 == 0
        for rank, match in enumerate(
            brute_force(query_id, query, quantized_rows, 10), start=1
        )
    )


@pytest.mark.background
@pytest.mark.parametrize("bits", [11, 12, 13, 25, 27, 31])
def test_distinguishes_large_scores_that_differ_by_one(spark, bits):
    vectors = [(i, [2.0**bits, float(i + 1)]) for i in range(4)]
    quantized_df = quantize(frame(spark, vectors, EMBEDDINGS_SCHEMA), scale=1)
    assert sort_rows(
        top_k(quantized_df.filter("vec_id = 0"), quantized_df, 3).collect()
    ) == sort_rows((0, 4 - i, i, 4**bits + i + 1) for i in (1, 2, 3))


@pytest.mark.background
@pytest.mark.parametrize("size", [0, 1, 2])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    quantized_df = quantize(
        frame(spark, [(i, [1.0]) for i in range(size)], EMBEDDINGS_SCHEMA)
    )
    assert top_k(quantized_df, quantized_df, 10).count() == size * (size - 1)


@pytest.mark.background
def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    vectors = [
        [1.0, 0.0],
        [3e6, 0.0],
        [0.5, 0.0],
        [-3e38, 0.0],
        [2.0, 3e38],
        [3e38, 0.0],
    ]
    quantized_df = quantize(frame(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA))
    first_vector_df = quantized_df.filter("vec_id = 0")
    assert sort_rows(
        top_k(first_vector_df, quantized_df.filter("vec_id < 5"), 3).collect()
    ) == [
        (0, 1, 1, 3_145_728_000_000),
        (0, 2, 4, 2**21),
        (0, 3, 2, 2**19),
    ]
    assert sort_rows(
        top_k(quantized_df.filter("vec_id = 4"), first_vector_df, 3).collect()
    ) == [(4, 1, 0, 2**21)]
    with pytest.raises(SparkRuntimeException, match="exceeds 64 bits"):
        top_k(first_vector_df, quantized_df, 3).collect()


@pytest.mark.background
def test_report_matches_brute_force_on_sample_embeddings(spark, medium_tables):
    rows = queries.read_table(spark, medium_tables, "embeddings").collect()
    quantized_rows = [
        (row.vec_id, [floor(1024 * x) for x in row.embedding]) for row in rows
    ]
    assert sort_rows(
        queries.nearest_embeddings(spark, medium_tables).collect()
    ) == sort_rows(
        (query_id, rank, *match[1:])
        for query_id, query in quantized_rows
        if query_id % 100 == 0
        for rank, match in enumerate(
            brute_force(query_id, query, quantized_rows, 10), start=1
        )
    )
