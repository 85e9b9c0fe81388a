"""Running sums and recursive EMAs over series of any length, computed in parallel slices."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    floor,
    lag,
    last,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from formcast.functions.missing import nan_to_null
from formcast.operators.slicing import SLICE_COLUMN, Slicing
from formcast.operators.smoothing import DOUBLE_EPSILON, decay_factor, ema_column_name


def _cumulative_window(window: WindowSpec, end: int = 0) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Replace each of the ``value_cols`` with its cumulative sum per key.

    Keys and values must not be null. The input is scanned several times and should be checkpointed.
    """
    slicing = Slicing.of(rows, [struct(*keys), *map(col, order_by)], num_slices)
    sliced_df = slicing.assign(rows)
    slice_keys = [*keys, SLICE_COLUMN]
    preceding_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN), -1
    )
    carries_df = (
        sliced_df.filter(slicing.touches_cut())
        .groupBy(*slice_keys)
        .agg(
            *[
                F.sum(F.sum(name)).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ]
        )
    )
    slice_window = _cumulative_window(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    local_sums_df = sliced_df.withColumns(
        {name: F.sum(name).over(slice_window) for name in value_cols}
    )
    totals = {
        name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in value_cols
    }
    return (
        local_sums_df.join(slicing.side(carries_df), slice_keys, "left")
        .withColumns(totals)
        .select(*rows.columns)
    )


def _retention_factor(gap: Column, span: int) -> Column:
    """Return the weight of the previous mean for a value ``gap`` rows after the last non-null one.

    A tiny constant keeps the weight positive on underflow, so that its logarithm is defined.
    """
    decayed_weight = F.pow(decay_factor(span), gap)
    return (
        decayed_weight / (decayed_weight + (1 - decay_factor(span)))
        + DOUBLE_EPSILON / 8
    )


def _decay_horizon(span: int) -> int:
    """Return the row count after which earlier values are negligible, for any pattern of nulls."""
    decay = decay_factor(span)
    slowest_decay = max(
        (decay**gap / (decay**gap + 1 - decay)) ** (1 / gap)
        for gap in range(1, 20 * span)
    )
    return math.ceil(math.log(DOUBLE_EPSILON, slowest_decay)) if slowest_decay else 1


def _solve_linear_recurrence(
    rows: DataFrame, slice_keys: Sequence[str], has_value: Column, span: int
) -> DataFrame:
    """Replace ``_shift_<span>`` with the running result of ``y -> slope * y + shift``.

    This is the cumulative sum of shift divided by the cumulative product of the slopes, rescaled by
    that product. The product would underflow on a long series, so it restarts in each block and
    the previous block's result is carried in. Older blocks are below double precision.
    """
    block_length = _decay_horizon(span)
    shift_col = f"_shift_{span}"
    product = col("_product")
    block_window = _cumulative_window(
        Window.partitionBy(*slice_keys, "_block").orderBy("_step")
    )
    # This ordering lets the series window reuse the block window's sort.
    series_window = Window.partitionBy(*slice_keys).orderBy("_block", "_step")
    block_result = when(col("_step") % block_length == block_length - 1, col("_own"))
    carry = coalesce(
        last(block_result, True).over(_cumulative_window(series_window, -1)), lit(0.0)
    )
    return (
        rows.withColumn("_block", floor(col("_step") / block_length))
        .withColumn("_product", exp(F.sum(f"_log_slope_{span}").over(block_window)))
        .withColumn(
            "_own", product * F.sum(col(shift_col) / product).over(block_window)
        )
        .withColumn(shift_col, when(has_value, col("_own") + product * carry))
        .withColumn(
            shift_col, last(shift_col, True).over(_cumulative_window(series_window))
        )
    )


def with_recursive_history_means(
    rows: DataFrame,
    slicing: Slicing,
    key: str,
    moment: str,
    value: str,
    spans: Sequence[int],
) -> DataFrame:
    """Add recursive EMAs and ``previous_<moment>`` over series of any length, nulls allowed.

    ``slicing`` must order the rows uniquely, starting with the key, which must not be null. The
    mean is null until the first value and starts at that value. A null forward-fills the mean and
    decays its weight, so the next value is weighted more heavily.

    Each value updates the mean by an affine transform, and these transforms compose. Each slice of
    a series is therefore reduced to a single transform. Folding those gives the initial mean of
    each slice, and the slices are then scanned in parallel.
    """
    slice_keys = [key, SLICE_COLUMN]
    observation = nan_to_null(value)
    gap = col("_gap")
    slice_window = Window.partitionBy(*slice_keys).orderBy(*slicing.sort_order[1:])
    non_null_step = when(observation.isNotNull(), col("_step"))
    coefficients = {}
    for span in spans:
        retention = _retention_factor(gap, span)
        coefficients[f"_log_slope_{span}"] = coalesce(log(retention), lit(0.0))
        coefficients[f"_shift_{span}"] = coalesce(
            observation * (1 - retention), observation, lit(0.0)
        )
    coefficients_df = (
        slicing.spread(slicing.assign(rows), key)
        .withColumns(
            {
                "_step": row_number().over(slice_window),
                "_before": lag(moment).over(slice_window),
            }
        )
        .withColumn(
            "_gap",
            non_null_step
            - F.max(non_null_step).over(_cumulative_window(slice_window, -1)),
        )
        .withColumns(coefficients)
    )
    carries_df = _compute_slice_carries(
        coefficients_df.filter(slicing.touches_cut()), key, moment, observation, spans
    )
    is_first_value = observation.isNotNull() & gap.isNull()
    scanned_df = coefficients_df.join(
        slicing.side(carries_df), slice_keys, "left"
    ).withColumns(
        {
            f"_shift_{span}": coalesce(
                when(is_first_value, col(f"_head_{span}")), f"_shift_{span}"
            )
            for span in spans
        }
    )
    for span in spans:
        scanned_df = _solve_linear_recurrence(
            scanned_df, slice_keys, observation.isNotNull(), span
        )
    return scanned_df.select(
        *rows.columns,
        *[
            coalesce(f"_shift_{s}", f"_handed_{s}").alias(ema_column_name(value, s))
            for s in spans
        ],
        coalesce("_before", "_handed_moment").alias(f"previous_{moment}"),
    )


def _compute_slice_carries(
    coefficients_df: DataFrame,
    key: str,
    moment: str,
    observation: Column,
    spans: Sequence[int],
) -> DataFrame:
    """Return the state that each slice of a series starts from.

    ``_handed_<span>`` is the mean carried in from preceding slices, and ``_head_<span>`` is the
    mean at the slice's first non-null value.
    """
    following_window = _cumulative_window(
        Window.partitionBy(key, SLICE_COLUMN).orderBy(desc("_step")), -1
    )
    non_null_step = when(observation.isNotNull(), col("_step"))
    decay_exprs = {
        f"_fade_{span}": exp(F.sum(f"_log_slope_{span}").over(following_window))
        for span in spans
    }

    def compose_slice_transform(span: int) -> Column:
        shift = col(f"_shift_{span}") * coalesce(f"_fade_{span}", lit(1.0))
        return array(exp(F.sum(f"_log_slope_{span}")), F.sum(shift)).alias(
            f"_whole_{span}"
        )

    series_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    first_value = col("_head")
    offset = col("_start")
    preceding_window = _cumulative_window(series_window, -1)
    slice_stats_df = (
        coefficients_df.withColumns(decay_exprs)
        .groupBy(key, SLICE_COLUMN)
        .agg(
            count("*").alias("_length"),
            F.min(non_null_step).alias("_first"),
            F.max(non_null_step).alias("_last"),
            min_by(observation, non_null_step).alias("_head"),
            max_by(moment, "_step").alias("_moment"),
            *map(compose_slice_transform, spans),
        )
        .withColumn(
            "_start",
            F.sum("_length").over(_cumulative_window(series_window)) - col("_length"),
        )
        .withColumn(
            "_gap",
            offset
            + col("_first")
            - F.max(offset + col("_last")).over(preceding_window),
        )
    )

    # A series has few slices, so it is cheap for each to fold over all preceding ones.
    carry_exprs = {"_handed_moment": lag("_moment").over(series_window)}
    first_means = []
    for span in spans:
        retention = _retention_factor(col("_gap"), span)
        slice_transform = col(f"_whole_{span}")
        slope = slice_transform[0] * coalesce(retention, lit(0.0))
        carry_transform = when(
            first_value.isNotNull(),
            array(slope, slice_transform[1] - slope * first_value),
        )
        carry_exprs[f"_handed_{span}"] = aggregate(
            collect_list(carry_transform).over(preceding_window),
            lit(None).cast("double"),
            lambda acc, x: x[0] * coalesce(acc, lit(0.0)) + x[1],
        )
        first_means.append(
            (first_value + retention * (col(f"_handed_{span}") - first_value)).alias(
                f"_head_{span}"
            )
        )
    return slice_stats_df.withColumns(carry_exprs).select(
        key, SLICE_COLUMN, *carry_exprs, *first_means
    )
