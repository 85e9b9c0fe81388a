"""Exponential moving averages (EMAs) over ordered series, built from window functions.

For a span S, each row has (S - 1) / (S + 1) times the weight of the next. Weights decay per
row, not per day. The EMA of column x for span S is added as ``x_ema_S``.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from formcast.operators.slicing import SLICE_COLUMN, Slicing

DOUBLE_EPSILON = 2.0**-53

_STEP_COLUMN = "_step"


def decay_factor(span: int) -> float:
    if span < 1:
        raise ValueError(f"a span must be at least 1, not {span}")
    return (span - 1) / (span + 1)


def ema_column_name(value: str, span: int) -> str:
    return f"{value}_ema_{span}"


def _cumulative_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _block_length(span: int) -> int:
    """Return a block length over which weights decay below double precision without overflow.

    Rounding up to a power of eight lets similar spans share one sort.
    """
    return 8 ** math.ceil(math.log(math.log(DOUBLE_EPSILON, decay_factor(span)), 8))


def _block_column_name(span: int) -> str:
    return f"_block_{_block_length(span)}"


def _with_decayed_sums(
    rows: DataFrame, keys: Sequence[str], terms: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add an exponentially decayed cumulative sum for each name -> (term, span) in ``terms``.

    This is the cumulative sum of term / decay^step, rescaled by decay^step. The quotient would
    overflow on a long series, so steps are counted from the start of a block and the previous
    block's total is carried in. Older blocks are below double precision.
    """
    scaling_exprs = {}
    block_sums = {}
    decayed_sums = {}
    for name, (term, span) in terms.items():
        if span == 1:
            decayed_sums[name] = term
            continue
        decay = decay_factor(span)
        block_length = _block_length(span)
        block_col = _block_column_name(span)
        decay_col = f"_fade_{span}"
        scaling_exprs[block_col] = floor(col(_STEP_COLUMN) / block_length)
        scaling_exprs[decay_col] = F.pow(decay, col(_STEP_COLUMN) % block_length)
        scaled_sum = F.sum(term / col(decay_col))
        block_sums[f"_own_{name}"] = scaled_sum.over(
            _cumulative_window([*keys, block_col], [_STEP_COLUMN])
        )
        previous_block_window = (
            Window.partitionBy(*keys).orderBy(block_col).rangeBetween(-1, -1)
        )
        carry = (
            coalesce(scaled_sum.over(previous_block_window), lit(0.0))
            * decay**block_length
        )
        decayed_sums[name] = (col(f"_own_{name}") + carry) * col(decay_col)
    # This ordering lets the second window reuse the first window's sort.
    return (
        rows.withColumns(scaling_exprs)
        .withColumns(block_sums)
        .withColumns(decayed_sums)
    )


def _with_non_null_series_emas(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    spans: Sequence[int],
    mean_fn: Callable[[Column, float], Column],
) -> DataFrame:
    window = _cumulative_window(keys, order)
    observation = col(value)
    numbered_df = rows.withColumns(
        {
            _STEP_COLUMN: row_number().over(window),
            "_first": first(observation).over(window),
            "_low": F.min(observation).over(window),
            "_high": F.max(observation).over(window),
        }
    )
    terms = {ema_column_name(value, span): (observation, span) for span in spans}
    # Clamp each mean to the running minimum and maximum. This keeps a constant series exactly
    # constant, which scalers and correlations rely on.
    means = {
        name: least(greatest(mean_fn(col(name), decay_factor(span)), "_low"), "_high")
        for name, (_, span) in terms.items()
    }
    smoothed_df = _with_decayed_sums(numbered_df, keys, terms).withColumns(means)
    return smoothed_df.drop(*set(smoothed_df.columns).difference(rows.columns, means))


def with_weighted_means(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add the exponentially weighted mean of all values up to and including the current row.

    Intended for series of bounded length without nulls, such as daily totals. Otherwise use
    ``with_history_means``.
    """

    def compute_mean(decayed_sum: Column, decay: float) -> Column:
        return decayed_sum * (1 - decay) / (1 - F.pow(decay, _STEP_COLUMN))

    return _with_non_null_series_emas(rows, keys, order, value, spans, compute_mean)


def with_recursive_means(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add the recursive EMA, seeded with the first value, with smoothing factor 2 / (span + 1).

    Intended for series of bounded length without nulls. Otherwise use
    ``with_recursive_history_means``.
    """

    def compute_mean(decayed_sum: Column, decay: float) -> Column:
        return decayed_sum * (1 - decay) + col("_first") * F.pow(decay, _STEP_COLUMN)

    return _with_non_null_series_emas(rows, keys, order, value, spans, compute_mean)


def short_series_ema(value: str, window: WindowSpec, span: int) -> Column:
    """Return the recursive EMA over a short series that may contain nulls.

    A null forward-fills the mean and decays its weight, so the next value is weighted more
    heavily. Every row folds over all preceding rows, so limit the series length first.
    """
    decay = decay_factor(span)
    value_struct = struct(col(value).cast("double").alias("value"))
    history = collect_list(value_struct).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def update_state(state: Column, row: Column) -> Column:
        mean = state["mean"]
        observation = row["value"]
        decayed_weight = state["weight"] * decay
        updated_mean = mean + (observation - mean) * (1 - decay) / (
            decayed_weight + (1 - decay)
        )
        return struct(
            coalesce(updated_mean, mean, observation).alias("mean"),
            when(observation.isNull(), decayed_weight).otherwise(1.0).alias("weight"),
        )

    initial_state = struct(
        lit(None).cast("double").alias("mean"), lit(1.0).alias("weight")
    )
    return aggregate(history, initial_state, update_state)["mean"]


def with_history_means(
    rows: DataFrame,
    slicing: Slicing,
    key: str,
    day: str,
    value: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add weighted means and ``previous_<day>`` over series of any length, nulls allowed.

    ``slicing`` must order the rows uniquely, starting with the key and the day. A null value
    forward-fills the previous mean and still decays the weights. Each slice of a series is
    summed independently and then combined with the sums carried in from preceding slices.
    """
    slice_keys = [key, SLICE_COLUMN]
    slice_window = _cumulative_window(slice_keys, slicing.order[1:])
    has_value = col(value).isNotNull()
    terms = {}
    for span in spans:
        terms[f"_sum_{span}"] = (coalesce(col(value).cast("double"), lit(0.0)), span)
        terms[f"_weight_{span}"] = (has_value.cast("double"), span)
    span_by_column = {name: span for name, (_, span) in terms.items()}

    numbered_df = slicing.assign(rows).withColumn(
        _STEP_COLUMN, row_number().over(slice_window)
    )
    local_sums_df = _with_decayed_sums(numbered_df, slice_keys, terms)
    carries_df = _compute_slice_carries(
        local_sums_df.filter(slicing.touches_cut()), key, day, has_value, span_by_column
    )
    carry = col("_handed")
    sort_cols = [_block_column_name(span) for span in spans if span > 1][-1:] + [
        _STEP_COLUMN
    ]

    def add_carry(name: str) -> Column:
        decayed_carry = carry[name] * F.pow(
            decay_factor(span_by_column[name]), col(_STEP_COLUMN) + col("_age")
        )
        return col(name) + coalesce(decayed_carry, lit(0.0))

    def compute_mean(span: int) -> Column:
        current_mean = when(
            has_value, add_carry(f"_sum_{span}") / add_carry(f"_weight_{span}")
        )
        filled_mean = last(current_mean, ignorenulls=True).over(
            _cumulative_window(slice_keys, sort_cols)
        )
        return coalesce(filled_mean, carry[f"_sum_{span}"] / carry[f"_weight_{span}"])

    previous_day = lag(day).over(Window.partitionBy(*slice_keys).orderBy(*sort_cols))
    return local_sums_df.join(slicing.side(carries_df), slice_keys, "left").select(
        *rows.columns,
        *[compute_mean(span).alias(ema_column_name(value, span)) for span in spans],
        coalesce(previous_day, "_previous_day").alias(f"previous_{day}"),
    )


def _compute_slice_carries(
    local_sums_df: DataFrame,
    key: str,
    day: str,
    has_value: Column,
    span_by_column: Mapping[str, int],
) -> DataFrame:
    """Return the state carried into each slice of a series from the preceding slices.

    ``_handed`` holds the sums at the last non-null value, which is ``_age`` rows before the
    start of the slice.
    """
    non_null_step = when(has_value, col(_STEP_COLUMN))
    slice_stats_df = local_sums_df.groupBy(key, SLICE_COLUMN).agg(
        count("*").alias("_length"),
        F.max(day).alias("_last_day"),
        F.max(non_null_step).alias("_last_known"),
        *[
            coalesce(max_by(name, non_null_step), lit(0.0)).alias(name)
            for name in span_by_column
        ],
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = slice_stats_df.withColumn(
        "_start", coalesce(F.sum("_length").over(preceding_window), lit(0))
    )
    offsets_df = offsets_df.withColumn(
        _STEP_COLUMN, col("_start") + coalesce("_last_known", "_length")
    )
    cumulative_df = _with_decayed_sums(
        offsets_df, [key], {n: (col(n), span) for n, span in span_by_column.items()}
    )
    state = when(col("_last_known").isNotNull(), struct(_STEP_COLUMN, *span_by_column))
    carry = last(state, ignorenulls=True).over(preceding_window)
    return cumulative_df.select(
        key,
        SLICE_COLUMN,
        carry.alias("_handed"),
        (col("_start") - carry[_STEP_COLUMN]).alias("_age"),
        F.max("_last_day").over(preceding_window).alias("_previous_day"),
    )
