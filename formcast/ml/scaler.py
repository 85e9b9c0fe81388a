"""Feature standardization.

MLlib's scaler divides by the sample standard deviation and identifies features by position. This
one uses the population standard deviation and matches features by name.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop, when

from formcast.functions.missing import number_or_zero
from formcast.ml.stages import RecordModel
from formcast.schemas import require_columns
from formcast.sources.reports import create_report_df


class Scaler(RecordModel, HasOutputCols):
    """Standardizes each feature x as (x - mean) / scale, treating a missing x as 0.

    The feature columns are overwritten unless ``outputCols`` specifies other columns.
    """

    def __init__(
        self,
        features: Sequence[str],
        means: Sequence[float],
        scales: Sequence[float],
        n_rows: int | None = None,
    ):
        super().__init__()
        if not len(features) == len(means) == len(scales):
            raise ValueError("a scaler needs one mean and one scale for each feature")
        self.features = list(features)
        self.means = list(means)
        self.scales = list(scales)
        self.n_rows = n_rows
        self._setDefault(outputCols=self.features)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute means and scales in a single aggregation. Constant features get scale 1."""
        require_columns(df, features, "the scaler")
        means, scales = [], []
        for value in map(number_or_zero, features):
            has_variance = F.min(value) < F.max(value)
            means.append(
                coalesce(when(has_variance, avg(value)), F.min(value), lit(0.0))
            )
            scales.append(when(has_variance, stddev_pop(value)).otherwise(1.0))
        return cls(features, *df.agg(array(*means), array(*scales), count("*")).first())

    def columns(self, df: DataFrame) -> list[Column]:
        """Return the standardized feature columns, in the scaler's feature order."""
        require_columns(df, self.features, "the scaler")
        return [
            ((number_or_zero(name) - mean) / scale).alias(name)
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = self.columns(dataset)
        return dataset.withColumns(
            dict(zip(self.getOutputCols(), scaled_cols, strict=True))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature, or no rows if fitted on an empty dataset."""
        stats = enumerate(zip(self.features, self.means, self.scales), start=1)
        rows = [
            (name, position, self.n_rows, mean, scale)
            for position, (name, mean, scale) in stats
        ]
        schema = (
            "feature string, feature_no int, n_rows bigint, mean double, scale double"
        )
        return create_report_df(spark, [] if self.n_rows == 0 else rows, schema)

    def to_record(self) -> pa.Table:
        return pa.table(
            {
                "features": pa.array([self.features], pa.list_(pa.string())),
                "means": pa.array([self.means], pa.list_(pa.float64())),
                "scales": pa.array([self.scales], pa.list_(pa.float64())),
                "n_rows": pa.array([self.n_rows], pa.int64()),
            }
        )

    @classmethod
    def from_record(cls, record: Mapping) -> "Scaler":
        return cls(
            record["features"], record["means"], record["scales"], record.get("n_rows")
        )


class Standardizer(
    Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a ``Scaler`` as a pipeline stage, so it is refitted on each cross-validation fold."""

    def __init__(self, features: Sequence[str] = (), output_cols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(features), outputCols=list(output_cols))

    def _fit(self, dataset: DataFrame) -> Scaler:
        scaler = Scaler.fit(dataset, self.getInputCols())
        return scaler.copy({scaler.outputCols: self.getOutputCols() or scaler.features})
