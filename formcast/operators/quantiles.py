"""Exact quantiles of data of any cardinality, without sorting or collecting the values.

Each target rank starts with a bracket from the minimum to the maximum value. Each pass builds an
equal-width histogram of every unresolved bracket. The bin that contains the rank, narrowed to its
own minimum and maximum, becomes the next bracket. Only counts are shuffled. A pass narrows a
bracket by a factor of 1,000 or more, so a trillion uniformly distributed values take about five.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    map_from_entries,
    nanvl,
    struct,
    transform,
    try_divide,
    when,
)

from formcast.operators.reuse import materialize_to_parquet
from formcast.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    estimate_broadcast_size,
    rebalance,
)

BINS = 1024


def _bin_index(num_bins: int) -> Column:
    """Return the bin of ``x``, monotonic in ``x``.

    Each endpoint gets its own bin, so even an infinite bracket shrinks.
    """
    x = col("x")
    low = col("low")
    high = col("high")
    fraction = nanvl(try_divide(x / 2 - low / 2, high / 2 - low / 2), lit(None))
    interior_bin = coalesce(floor(fraction * num_bins), lit(0))
    return when(x == low, -1).when(x == high, num_bins + 1).otherwise(interior_bin)


def _narrow_brackets(
    values_df: DataFrame,
    ranks_df: DataFrame,
    keys: Sequence[str],
    num_bins: int,
    join_hint: str,
) -> DataFrame:
    """Return the ranks with narrowed brackets. ``before`` counts the values below a bracket."""
    bracket_cols = [*keys, "low", "high"]
    histogram_df = (
        values_df.join(
            ranks_df.select(*bracket_cols).distinct().hint(join_hint), list(keys)
        )
        .filter(col("x").between(col("low"), col("high")))
        .groupBy(*bracket_cols, _bin_index(num_bins))
        .agg(
            F.sum("count").alias("held"),
            F.min("x").alias("least"),
            F.max("x").alias("most"),
        )
        .withColumn(
            "through",
            F.sum("held").over(Window.partitionBy(*bracket_cols).orderBy("least")),
        )
    )
    end = col("before") + col("through")
    start = end - col("held")
    target_bins_df = ranks_df.join(histogram_df, bracket_cols).filter(
        col("rank").between(start, end - 1)
    )
    return target_bins_df.select(*keys, "rank", start, "least", "most").toDF(
        *ranks_df.columns
    )


def compute_order_statistics(
    values_df: DataFrame,
    keys: Sequence[str],
    positions_fn: Callable[[Column], Sequence[Column]],
    num_bins: int = BINS,
) -> DataFrame:
    """Return ``n_values`` and the array ``found`` of sorted values at ``positions_fn(n)`` per key.

    ``values_df`` has one or more key columns, a double ``x`` and its frequency ``count``; none may
    be null or NaN. It is scanned once per pass. Positions range from 0 to n - 1, and fractional
    positions are linearly interpolated.
    """
    n = F.sum("count")
    position_aggs = n.alias("n_values"), array(*positions_fn(n)).alias("positions")
    bound_aggs = F.min("x").alias("low"), F.max("x").alias("high")
    ranges_df = materialize_to_parquet(
        values_df.groupBy(*keys).agg(*position_aggs, *bound_aggs), "ranges"
    )
    adjacent_ranks = flatten(
        transform("positions", lambda pos: array(floor(pos), ceil(pos)))
    )
    rank = explode(array_distinct(adjacent_ranks))
    count_below = lit(0).cast("long")
    ranks_df = ranges_df.select(
        *keys, rank.alias("rank"), count_below.alias("before"), "low", "high"
    )
    is_unresolved = col("low") < col("high")
    while size_bytes := estimate_broadcast_size(ranks_df.filter(is_unresolved)):
        join_hint = "broadcast" if size_bytes <= BROADCAST_THRESHOLD_BYTES else "merge"
        narrowed_df = _narrow_brackets(
            values_df, ranks_df.filter(is_unresolved), keys, num_bins, join_hint
        )
        # A checkpoint would keep the plan's size estimate, which squares with every pass.
        ranks_df = materialize_to_parquet(
            rebalance(ranks_df.filter(~is_unresolved).union(narrowed_df)), "ranks"
        )

    def interpolate(position: Column) -> Column:
        lower = col("at")[floor(position)]
        upper = col("at")[ceil(position)]
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position % 1)
        )

    value_by_rank = map_from_entries(collect_list(struct("rank", "low"))).alias("at")
    resolved_df = ranges_df.join(ranks_df.groupBy(*keys).agg(value_by_rank), list(keys))
    return resolved_df.select(
        *keys, "n_values", transform("positions", interpolate).alias("found")
    )


def exact_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    num_bins: int = BINS,
) -> DataFrame:
    """Return the array ``quantiles`` per key, with one entry for each level in [0, 1].

    Quantile p of n sorted values is at position (n - 1) * p; see ``compute_order_statistics``.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"quantile levels must lie between 0 and 1, not {levels}")
    stats_df = compute_order_statistics(
        values_df,
        keys,
        lambda n: [(n - 1) * float(level) for level in levels],
        num_bins,
    )
    return stats_df.select(*keys, col("found").alias("quantiles"))
