"""Prediction intervals with a target coverage probability, for any regression model.

Implements split conformal prediction (Vovk et al., 2005). Given n absolute errors on held-out rows,
the radius is the k-th smallest, where k = ceil(coverage * (n + 1)). The error of a new exchangeable
row is within that radius with at least the target probability, for any error distribution.
Order statistics are computed exactly by counting, so no task has to hold all errors of a group.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters as To
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from formcast.functions.missing import nan_to_null
from formcast.ml.stages import TableModel, param
from formcast.operators.quantiles import compute_order_statistics
from formcast.operators.reuse import materialize_to_parquet
from formcast.operators.skew import broadcast_if_small
from formcast.schemas import require_columns

DEFAULT_COVERAGE_PERCENT = 90


class _IntervalParams(HasLabelCol, HasPredictionCol):
    percent = param(
        "percent", "how many in 100 intervals should hold the real value", To.toInt
    )
    keys = param(
        "keys", "columns whose groups get own radii, coarsest first", To.toListString
    )

    def _group(self, depth: int) -> Column:
        """Build a null-safe group key from the first ``depth`` key columns."""
        return to_json(struct(*self.getOrDefault("keys")[:depth]))


class IntervalModel(TableModel, _IntervalParams):
    """Adds ``low`` and ``high`` bounds around each prediction. Supports streaming DataFrames.

    ``table`` stores ``n_errors`` and ``radius`` for each ``group`` at each key ``depth``. A row uses
    the radius of its most specific calibrated group, falling back to the global radius.
    Both bounds are null if no radius is available or the prediction is missing.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = self.getOrDefault("keys")
        depth = col("depth")
        require_columns(dataset, [*keys, self.getPredictionCol()], "intervals")
        (global_radius,) = self.table.filter(depth == 0).agg(F.max("radius")).first()
        df = dataset.withColumn("_radius", lit(global_radius).cast("double"))
        for level in range(1, len(keys) + 1):
            radii_df = self.table.filter(depth == level).select("group", "radius")
            join_cond = self._group(level) == col("_group")
            df = df.join(
                broadcast_if_small(radii_df.toDF("_group", "_finer")), join_cond, "left"
            )
            df = df.withColumn("_radius", coalesce("_finer", "_radius"))
            df = df.drop("_group", "_finer")
        prediction = nan_to_null(self.getPredictionCol())
        radius = col("_radius")
        return df.withColumns(
            {"low": prediction - radius, "high": prediction + radius}
        ).drop("_radius")


class IntervalCalibrator(
    Estimator, _IntervalParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits an ``IntervalModel`` on labels and out-of-sample predictions.

    Rows missing either value are skipped. A group gets no radius if it has too few errors to
    guarantee ``percent`` coverage: 90% needs at least 9, and 99% needs at least 99.
    """

    def __init__(self, label: str = "label", keys: Sequence[str] = (), **params):
        super().__init__()
        self._setDefault(percent=DEFAULT_COVERAGE_PERCENT)
        self._set(labelCol=label, keys=list(keys), **params)

    def _fit(self, dataset: DataFrame) -> IntervalModel:
        keys = self.getOrDefault("keys")
        percent = self.getOrDefault("percent")
        label_col = self.getLabelCol()
        prediction_col = self.getPredictionCol()
        if not 0 < percent < 100:
            raise ValueError(f"intervals can hold from 1 to 99 percent, not {percent}")
        require_columns(
            dataset, [*keys, label_col, prediction_col], "calibrating intervals"
        )

        def conformal_rank(n_errors: Column) -> Column:
            return call_function("div", (n_errors + 1) * percent + 99, lit(100))

        abs_error = F.abs(nan_to_null(prediction_col) - nan_to_null(label_col)).alias(
            "x"
        )
        group_keys = array(*map(self._group, range(len(keys) + 1))).alias("groups")
        errors_df = materialize_to_parquet(
            dataset.select(group_keys, abs_error).dropna(subset="x"), "errors"
        ).select(
            posexplode("groups").alias("depth", "group"), "x", lit(1).alias("count")
        )
        ranked_df = compute_order_statistics(
            errors_df, ["depth", "group"], lambda n: [least(conformal_rank(n), n) - 1]
        )
        n = col("n_values")
        radii_df = ranked_df.filter(conformal_rank(n) <= n).select(
            "depth", "group", n, col("found")[0]
        )
        table = materialize_to_parquet(
            radii_df.toDF("depth", "group", "n_errors", "radius"), "radii"
        )
        return self._copyValues(IntervalModel(table))


def is_covered(label: str) -> Column:
    """Return whether the label is within the interval (inclusive), or null if either is missing."""
    return nan_to_null(label).between(col("low"), col("high"))


def compute_coverage(df: DataFrame, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return count, coverage and mean width per key, over rows with a label and an interval."""
    covered = is_covered(label)
    return df.groupBy(*keys).agg(
        count(covered).alias("n_judged"),
        avg(covered.cast("int")).alias("coverage"),
        avg(when(covered.isNotNull(), col("high") - col("low"))).alias("mean_width"),
    )
