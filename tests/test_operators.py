from collections import Counter
from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from formcast.operators.pairing import join_to_both_sides, pair_within_groups
from formcast.operators.ranking import (
    SortKey,
    nulls_last,
    with_global_row_number,
    with_sort_position,
)
from formcast.operators.sampling import (
    sample_exact_size,
    with_content_key,
    with_holdout,
)
from formcast.operators.slicing import SLICE_COLUMN, Descending, Slicing
from formcast.schemas import MissingColumnsError
from formcast.sources.reports import create_report_df
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("tile_size", [1, 4, 128])
def test_each_pair_appears_once_for_any_tile_size(spark, tile_size):
    group_sizes = {"lone": 1, "two": 2, "full tile": 4, "crowd": 23}
    rows = [
        (group, f"t{n:02}", n)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    df = spark.createDataFrame(rows, "day string, team string, pts long")
    pairs_df = pair_within_groups(df, ["day"], "team", tile_size)
    expected = [(*a, *b[1:]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert_rows_equal(
        pairs_df.select("day", "team_a", "pts_a", "team_b", "pts_b"), expected
    )


def test_join_to_both_sides_returns_nulls_for_unmatched_side(spark):
    pairs_df = spark.createDataFrame(
        [(1, "A", "B")], "day long, team_a string, team_b string"
    )
    stats_df = spark.createDataFrame(
        [(1, "A", 5), (2, "B", 6)], "day long, team string, pts long"
    )
    assert_rows_equal(
        join_to_both_sides(pairs_df, stats_df, ["day"], "team").select(
            "pts_a", "pts_b"
        ),
        [(5, None)],
    )


def test_hot_key_is_distributed_across_slices(spark):
    df = spark.range(40_000).withColumn(
        "key", when(col("id") % 4 == 0, col("id") % 997)
    )
    sliced_df = Slicing.of(df, [col("key"), col("id")], slices=20).assign(df)
    sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    assert sum(sizes.values()) == 40_000
    assert max(sizes.values()) < 2 * 40_000 / 20


@pytest.mark.parametrize("slices", [1, 5, 300])
def test_global_row_numbers_are_ordered_and_consecutive(spark, slices):
    names = ["b", None, "", "B", "é", 'quote"\\', "\U0001f3c0", "Ａ", "b "]
    rows = [(names[n * n % len(names)], n % 50) for n in range(600)]
    df = spark.createDataFrame(rows, "name string, entry long")
    numbered_df = with_global_row_number(
        df, [*nulls_last(col("name")), col("entry")], "row_no", slices
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert_rows_equal(
        numbered_df,
        [(position, *row) for position, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.background
@pytest.mark.parametrize("falling", list(product([False, True], repeat=3)))
def test_mixed_sort_directions_match_reference_sort(spark, falling):
    names = ["A", "AB", "a", "", None, "é", "e\u0301", "\U0001f3c0", "Ａ", "A "]
    numbers = [-1.5, 0.1, 1 / 3, float("inf"), None]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, microsecond) for microsecond in range(3)
    ] + [None]
    rows = list(product(names, numbers, timestamps))
    sort_keys = list(map(SortKey, ["name", "mean", "at"], falling))
    df = create_report_df(spark, rows, "name string, mean double, at timestamp_ntz")
    for col_index, descending in reversed(list(enumerate(falling))):
        non_null_rows = [row for row in rows if row[col_index] is not None]
        non_null_rows.sort(key=lambda row: row[col_index], reverse=descending)
        rows = non_null_rows + [row for row in rows if row[col_index] is None]
    numbered_df = with_sort_position(df, sort_keys, slices=1 + 30 * sum(falling))
    assert_rows_equal(
        numbered_df, [(position, *row) for position, row in enumerate(rows, start=1)]
    )


def test_descending_strings_are_sliced_evenly_and_nan_sorts_last(spark):
    df = spark.range(20_000).withColumn("name", when(col("id") % 2 == 0, F.hex("id")))
    sort_order = [Descending(col("name")), Descending(col("id").cast("string"))]
    sizes = dict(
        Slicing.of(df, sort_order, slices=10)
        .assign(df)
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert len(sizes) >= 9 and max(sizes.values()) < 2 * 20_000 / 10
    means_df = create_report_df(spark, [[1.0], [float("nan")], [2.0]], "mean double")
    numbered_df = with_sort_position(means_df, [SortKey.parse("mean:desc")])
    assert_rows_equal(numbered_df, [(1, 2.0), (2, 1.0), (3, float("nan"))])
    with pytest.raises(MissingColumnsError, match="mean:down"):
        with_sort_position(means_df, [SortKey.parse("mean:down")])


def test_holdout_is_20_percent_per_group_and_depends_only_on_key_and_seed(spark):
    df = spark.range(20_000)
    split = collect_sorted_rows(with_holdout(df, ["id"]))
    holdout_counts = Counter(key % 4 for key, is_test in split if is_test)
    assert all(abs(holdout_counts[group] - 1000) < 2 * 5000**0.5 for group in range(4))
    assert (
        collect_sorted_rows(with_holdout(df.orderBy(desc("id")).repartition(3), ["id"]))
        == split
    )
    assert collect_sorted_rows(with_holdout(df, ["id"], seed=43)) != split


def test_sample_has_exact_size_and_is_independent_of_holdout(spark):
    df = with_holdout(spark.range(20_000), ["id"])
    sample = collect_sorted_rows(sample_exact_size(df, ["id"], 1000))
    assert len(set(sample)) == 1000
    assert 150 < sum(is_test for _, is_test in sample) < 250
    assert (
        collect_sorted_rows(sample_exact_size(df.repartition(5), ["id"], 1000))
        == sample
    )
    assert sample_exact_size(spark.range(7), ["id"], 1000).count() == 7


def test_content_keys_are_unique_and_independent_of_partitioning(spark):
    values = [(1, None), (None, 1), *[(2, 2)] * 10, *[(3, 3)] * 3]
    df = spark.createDataFrame(values, "a int, b int")
    keyed_rows = with_content_key(df, "key").collect()
    assert len({row.key for row in keyed_rows}) == len(keyed_rows) == len(values)
    assert sorted(
        with_content_key(df.repartition(3), "key", run=3).collect()
    ) == sorted(keyed_rows)
