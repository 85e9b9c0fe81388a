"""Build DataFrames from driver-side metrics, such as loss per epoch."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid running a job on Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
