"""Base classes for Spark ML pipeline stages, with tunable params and persistence.

Every estimator works in a ``Pipeline`` and with a ``CrossValidator``, and every fitted pipeline
can be saved and reloaded with ``PipelineModel.load``.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession

from formcast.sources import model_files


def param(name: str, doc: str, converter=None) -> Param:
    """Declare a class-level ``Param`` on a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


class Regressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base regressor over scalar numeric columns. Predicts null if fitted on an empty dataset.

    Any param can be passed as a keyword argument. Unset params fall back to ``DEFAULTS``.
    """

    DEFAULTS: Mapping[str, object] = {}

    def __init__(self, features: Sequence[str] = (), label: str = "label", **params):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(inputCols=list(features), labelCol=label, **params)

    @property
    def features(self) -> list[str]:
        return self.getInputCols()

    @property
    def label(self) -> str:
        return self.getLabelCol()


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.publish(self.sparkSession, f"{path}/data")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> "StoredModel":
        expected_class = f"{self.cls.__module__}.{self.cls.__name__}"
        metadata = self.loadMetadata(path, self.sparkSession, expected_class)
        model = self.cls.current(self.sparkSession, f"{path}/data")._resetUid(
            metadata["uid"]
        )
        self.getAndSetParams(model, metadata)
        return model


class StoredModel(Model, MLReadable, MLWritable):
    """A model that persists its fitted state as Parquet.

    ``save`` and ``load`` are the standard Spark ML methods, and each save needs a new path.
    ``publish`` and ``current`` use a versioned directory, so a job can replace a model while
    others read it.
    """

    @abstractmethod
    def publish(self, spark: SparkSession, model_dir: str) -> None:
        """Save the fitted state as the next version in ``model_dir``."""

    @classmethod
    @abstractmethod
    def current(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest published version from ``model_dir``."""

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)


class RecordModel(StoredModel):
    """A model whose fitted state fits in a single row."""

    @abstractmethod
    def to_record(self) -> pa.Table: ...

    @classmethod
    @abstractmethod
    def from_record(cls, record: Mapping) -> Self: ...

    def publish(self, spark: SparkSession, model_dir: str) -> None:
        model_files.save(spark, model_dir, self.to_record())

    @classmethod
    def current(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls.from_record(model_files.load(spark, model_dir))


class TableModel(StoredModel):
    """A model whose fitted ``table`` grows with the data and therefore stays distributed."""

    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = table

    def publish(self, spark: SparkSession, model_dir: str) -> None:
        param_values = {
            param.name: value for param, value in self.extractParamMap().items()
        }
        model_files.save_table(spark, model_dir, self.table, param_values)

    @classmethod
    def current(cls, spark: SparkSession, model_dir: str) -> Self:
        table, param_values = model_files.load_table(spark, model_dir)
        return cls(table)._set(**param_values)
