"""Pairwise self-joins, with the columns of the two sides suffixed _a and _b."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
)

from formcast.operators.skew import salted_join

SIDES = ("a", "b")
TILE_SIZE = 128


def _add_side_suffix(df: DataFrame, side: str, on: Sequence[str]) -> DataFrame:
    return df.toDF(*[name if name in on else f"{name}_{side}" for name in df.columns])


def pair_within_groups(
    df: DataFrame, on: Sequence[str], entity_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per unordered pair of entities that share ``on``; side a sorts first.

    ``df`` must already be aggregated to one row per group and entity. Each group is split
    into tiles of ``tile_size`` entities and joined tile by tile, so no join key yields more
    than ``tile_size`` squared rows and a skewed group is distributed across the cluster. A
    group that fits in one tile is not replicated.
    """
    group_window = Window.partitionBy(*on).orderBy(entity_col)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiled_df = df.withColumns(
        {
            "_tile": floor((row_number().over(group_window) - 1) / tile_size),
            "_last_tile": floor((count("*").over(full_group_window) - 1) / tile_size),
        }
    )
    later_tiles = explode(sequence("_tile_a", "_last_tile_a"))
    earlier_tiles = explode(sequence(lit(0), "_tile_b"))
    left_df = _add_side_suffix(tiled_df, "a", on).withColumn("_tile_b", later_tiles)
    right_df = _add_side_suffix(tiled_df, "b", on).withColumn("_tile_a", earlier_tiles)
    return (
        left_df.join(right_df, [*on, "_tile_a", "_tile_b"])
        .filter(col(f"{entity_col}_a") < col(f"{entity_col}_b"))
        .drop("_tile_a", "_tile_b", "_last_tile_a", "_last_tile_b")
    )


def count_pairs_as_side_a(on: Sequence[str], entity_col: str) -> Column:
    """Count the pairs in which a row would be side a, without running the self-join."""
    return row_number().over(Window.partitionBy(*on).orderBy(desc(entity_col))) - 1


def join_to_both_sides(
    pairs_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    entity_col: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table keyed by ``on`` and ``entity_col`` to both sides of each pair."""
    for side in SIDES:
        pairs_df = salted_join(
            pairs_df,
            _add_side_suffix(lookup_df, side, on),
            [*on, f"{entity_col}_{side}"],
            how,
        )
    return pairs_df
