"""Readers for Parquet input tables, and for box scores in any supported format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from formcast import schemas
from formcast.sources.box_csv import is_csv, read_box_csv
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.snapshots import DailySnapshots


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files, applying the types in ``schema`` to the columns that are present.

    Columns missing from the files are omitted rather than filled with nulls, so each job can
    decide whether they are optional or required. Columns not in ``schema`` keep their stored type.
    """
    df = spark.read.parquet(path)
    fields = [schema[f.name] if f.name in schema.names else f for f in df.schema]
    if fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(fields)).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_scores")


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each matching text file as a single row. Modifying a file changes its ``file_id``."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("text"),
    )


def read_box_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read box scores from CSV files, the latest snapshot in a directory, a keyed table or Parquet."""
    if is_csv(path):
        return read_box_csv(spark, path).lines
    for source in (DailySnapshots(spark, path), KeyedTable.open(spark, path)):
        if source.exists():
            return source.read()
    return read_parquet(spark, path, schemas.BOX_SCORES)
