"""Ablation-based feature importance for neural networks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formcast.functions.missing import number_or_zero
from formcast.ml.network import Network
from formcast.ml.perceptron import get_layer_views, predict

_ERROR_SUMS_SCHEMA = "feature string, n_lines bigint, base double, withheld double"


def compute_ablation_errors(
    df: DataFrame, network: Network, label_col: str
) -> DataFrame:
    """Compute the mean squared error with and without each ``feature``, without refitting.

    A feature is ablated by setting it to its saved mean, which is 0 after standardization. Each
    row is sent to Python once and scored for all ablations, and only per-batch sums are returned.
    """
    features = network.scaler.features
    sizes = network.sizes
    parameters = network.parameters

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layers = get_layer_views(sizes, parameters.astype(np.float64))
        masks = [
            np.array([name != ablated for name in features]) for ablated in features
        ]
        for batch in batches:
            *columns, labels = (column.to_numpy() for column in batch.columns)
            inputs = np.column_stack(columns)
            baseline_sse = np.square(predict(layers, inputs) - labels).sum()
            ablated_sse = {
                name: np.square(
                    predict(layers, np.where(mask, inputs, 0)) - labels
                ).sum()
                for name, mask in zip(features, masks)
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature": name,
                        "n_lines": len(labels),
                        "base": baseline_sse,
                        "withheld": sse,
                    }
                    for name, sse in ablated_sse.items()
                ]
            )

    scaled_df = df.select(
        *network.scaler.columns(df), number_or_zero(label_col).alias("_label")
    )
    mse_cols = [
        (F.sum(name) / F.sum("n_lines")).alias(f"{name}_mse")
        for name in ("base", "withheld")
    ]
    return (
        scaled_df.mapInArrow(sum_squared_errors, _ERROR_SUMS_SCHEMA)
        .groupBy("feature")
        .agg(F.sum("n_lines").alias("n_lines"), *mse_cols)
        .withColumn("mse_increase", col("withheld_mse") - col("base_mse"))
    )
