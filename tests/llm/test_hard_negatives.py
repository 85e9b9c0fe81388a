from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from formcast.llm import queries, residues
from formcast.llm.hard_negatives import HardNegativeMiner
from tests.llm.made_up import sort_rows, frame

LABELLED_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, is_anchor, miner=HardNegativeMiner()):
    valid_rows = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(
            x is not None and isfinite(x) for x in vector
        ):
            row = label, [floor(miner.scale * x) for x in vector]
            valid_rows[key] = min(valid_rows.get(key, row), row)
    for anchor, (label, vector) in valid_rows.items():
        if not is_anchor(anchor):
            continue
        scores = {
            key: sum(map(int.__mul__, vector, row[1]))
            for key, row in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda key: (-scores[key], key)
        )
        for positive in [key for key in ranked if valid_rows[key][0] == label][
            : miner.positives
        ]:
            low, high = (
                miner.min_percent * scores[positive],
                miner.max_percent * scores[positive],
            )
            negatives = [
                k
                for k in ranked
                if valid_rows[k][0] != label and low <= 100 * scores[k] <= high
            ]
            for rank, negative in enumerate(negatives[: miner.negatives], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def run_mining(
    spark, rows, miner=HardNegativeMiner(), schema=LABELLED_EMBEDDINGS_SCHEMA
):
    embeddings = frame(spark, rows, schema)
    return sort_rows(
        miner.mine(embeddings.filter("vec_id % 3 = 0"), embeddings).collect()
    )


def expected_negatives(rows, miner=HardNegativeMiner()):
    return sort_rows(brute_force(rows, lambda key: key % 3 == 0, miner))


@pytest.mark.parametrize("width", [1, 64, 600])
@pytest.mark.parametrize("bits", [0, 7, 12, 26, 31, 140, 1000])
def test_residue_inner_products_are_exact_at_any_magnitude(bits, width):
    samples = np.random.default_rng(bits).uniform(-1, 1, (9, width))
    # Add rows that produce the largest positive and negative products and the largest residues.
    rows = np.floor(np.vstack([samples, np.ones(width), -np.ones(width)]) * 2.0**bits)
    rows = np.vstack([rows, np.full(width, 125.0), np.zeros(width)])
    primes = residues.select_primes(rows, rows)
    encoded = residues.to_residues(rows, primes)
    int_rows = np.frompyfunc(int, 1, 1)(rows)
    assert encoded.dtype == np.float32 and len(primes) > 1
    assert (
        residues.compute_inner_products(encoded, encoded, primes).tolist()
        == (int_rows @ int_rows.T).tolist()
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "rule",
    [
        HardNegativeMiner(),
        HardNegativeMiner(2, 3, 0, 120, scale=2, shard_rows=16, block_rows=9),
    ],
    ids=["one cell", "many cells and ties"],
)
def test_mining_matches_brute_force_on_edge_cases(spark, rule):
    vectors = np.random.default_rng(1).normal(size=(70, 4)).tolist()
    rows = [(i, vector, i % 4) for i, vector in enumerate(vectors)]
    rows += [(100 + i, [1.0, 0.5, 0.0, 0.0], i % 2) for i in range(40)]
    rows += [
        (201, [], 0),
        (204, [0.0] * 4, 1),
        (207, [-0.001], 2),
        (210, vectors[0], 99),
    ]
    rows += [(-3, vectors[1], 1)] * 3 + [(213, vectors[2], 3), (213, vectors[3], 1)]
    rows += [(216, None, 0), (219, [1.0, None], 0), (222, [nan], 0), (225, [-inf], 0)]
    rows += [(228, vectors[4], None), (None, vectors[5], 0)]
    assert run_mining(spark, rows, rule) == expected_negatives(rows, rule) != []


@pytest.mark.background
def test_score_range_is_inclusive_and_string_labels_are_supported(spark):
    rows = [(0, [1.0], "cat"), (1, [1000.0], "cat")]
    rows += [(3 * x + 1, [float(x)], "dog") for x in (299, 300, 900, 901)]
    actual = run_mining(
        spark,
        rows,
        HardNegativeMiner(scale=1),
        LABELLED_EMBEDDINGS_SCHEMA.replace("int", "string"),
    )
    assert actual == [(0, 1, 1, 2701, 1000, 900), (0, 1, 2, 901, 1000, 300)]


@pytest.mark.background
def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 1.0], 0),
        (1, [3e38, 0.0], 0),
        (2, [3e13, 1.0], 0),
        (4, [4.0, 4.0], 0),
    ]
    rows += [
        (5, [2e13, 0.0], 1),
        (7, [2e13, 0.01], 1),
        (8, [1e30, -1e30], 1),
        (10, [3.0, 0.0], 1),
    ]
    miner = HardNegativeMiner(positives=2)
    assert run_mining(spark, rows, miner) == expected_negatives(rows, miner)
    assert [row[1:4] for row in expected_negatives(rows, miner)] == [
        (2, 1, 7),
        (2, 2, 5),
    ]
    with pytest.raises(SparkRuntimeException, match="exceeds 64 bits"):
        run_mining(spark, [*rows, (11, [2e38, 0.0], 1)], miner)


@pytest.mark.background
@pytest.mark.parametrize("labels", [[], [0], [0, 0, 0], [0, 1, 2]])
def test_returns_no_triples_without_positives_or_negatives(spark, labels):
    assert (
        run_mining(spark, [(i, [1.0 + i], label) for i, label in enumerate(labels)])
        == []
    )


def test_rejects_empty_score_range():
    with pytest.raises(ValueError, match="rising range"):
        HardNegativeMiner(min_percent=90, max_percent=30)


@pytest.mark.background
def test_mining_matches_brute_force_on_sample_embeddings(spark, medium_tables):
    embeddings = queries.read_table(spark, medium_tables, "embeddings")
    rows = embeddings.select("vec_id", "embedding", "label").collect()
    triples = sort_rows(brute_force(rows, lambda key: key % 100 == 0))
    assert (
        triples and sort_rows(queries.training_triples(embeddings).collect()) == triples
    )
