"""A trained neural network bundled with its scaler, so that the two always stay in sync."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from formcast.ml.perceptron import get_layer_views, predict
from formcast.ml.scaler import Scaler
from formcast.ml.stages import RecordModel
from formcast.schemas import SAVED_NETWORKS


class ModelError(ValueError):
    """Raised when a stored model is incomplete or its components are inconsistent."""


class Network(RecordModel, HasPredictionCol):
    """Scores rows in Arrow batches, in double precision and without dropout.

    ``settings`` holds the training hyperparameters, if known.
    """

    def __init__(
        self,
        scaler: Scaler,
        sizes: Sequence[int],
        parameters: np.ndarray,
        settings: Mapping | None = None,
    ):
        super().__init__()
        if sizes[0] != len(scaler.features) or sizes[-1] != 1:
            raise ModelError(
                f"sizes {sizes} do not lead from {len(scaler.features)} inputs to 1"
            )
        self.scaler = scaler
        self.sizes = tuple(sizes)
        self.settings = settings
        self.parameters = np.array(parameters, np.float32)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes, parameters = self.sizes, self.parameters

        @arrow_udf("double")
        def predict_udf(*features: pa.Array) -> pa.Array:
            inputs = np.column_stack([feature.to_numpy() for feature in features])
            return pa.array(
                predict(get_layer_views(sizes, parameters.astype(np.float64)), inputs)
            )

        return dataset.withColumn(
            self.getPredictionCol(), predict_udf(*self.scaler.columns(dataset))
        )

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return Network(self.scaler, self.sizes, parameters, self.settings)

    @classmethod
    def from_record(cls, record: Mapping) -> "Network":
        """Build a network from saved scaler fields and ``layers`` with one weight row per unit."""
        sizes = [len(record["features"])]
        param_arrays = []
        for layer_num, layer in enumerate(record["layers"], start=1):
            weights = np.array(layer["weights"])
            biases = np.array(layer["biases"])
            if weights.shape != (len(biases), sizes[-1]):
                raise ModelError(
                    f"layer {layer_num} has weights of shape {weights.shape}, which do not fit "
                    f"its {len(biases)} units and {sizes[-1]} inputs"
                )
            sizes.append(len(biases))
            param_arrays += [weights.T.ravel(), biases]
        settings = json.loads(record.get("settings") or "null")
        return cls(
            Scaler.from_record(record), sizes, np.concatenate(param_arrays), settings
        )

    def to_record(self) -> pa.Table:
        """Serialize the features, scaler, layer sizes, weights and settings to a one-row table."""
        layers = [
            {"weights": list(np.ascontiguousarray(weights.T)), "biases": biases}
            for weights, biases in get_layer_views(self.sizes, self.parameters)
        ]
        layers_type = to_arrow_type(SAVED_NETWORKS["layers"].dataType)
        return (
            self.scaler.to_record()
            .append_column("layer_sizes", pa.array([self.sizes], pa.list_(pa.int32())))
            .append_column("layers", pa.array([layers], layers_type))
            .append_column("settings", pa.array([json.dumps(self.settings)]))
        )
