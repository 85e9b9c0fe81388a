"""Versioned model storage in Parquet under ``folder/version=<n>/``. The highest version is current."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formcast.sources import storage

VERSION_COLUMN = "version"
_VERSION_PREFIX = f"{VERSION_COLUMN}="
_SETTINGS_FILE = "_settings.json"


def save(spark: SparkSession, folder: str, record: pa.Table) -> None:
    """Save a single-row Arrow table as the next model version."""
    buffer = pa.BufferOutputStream()
    pq.write_table(record, buffer, use_dictionary=False)
    path = f"{storage.next_numbered_path(spark, folder, _VERSION_PREFIX)}/model.parquet"
    storage.write_bytes(spark, path, buffer.getvalue().to_pybytes())


def find_latest_file(spark: SparkSession, folder: str) -> str | None:
    """Return the Parquet file path of the latest fully written version, or None if there is none."""
    for version in reversed(storage.list_entry_numbers(spark, folder, _VERSION_PREFIX)):
        for name in storage.list_suffixes(
            spark, f"{folder}/{_VERSION_PREFIX}{version}"
        ):
            if name.endswith(".parquet"):
                return f"{folder}/{_VERSION_PREFIX}{version}/{name}"
    return None


def load(spark: SparkSession, folder: str) -> dict:
    path = find_latest_file(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no model has been saved in {folder}")
    return (
        pq.ParquetFile(pa.BufferReader(storage.read_bytes(spark, path)))
        .read()
        .to_pylist()[0]
    )


def save_table(spark: SparkSession, folder: str, df: DataFrame, settings: dict) -> None:
    """Save a DataFrame as the next version. The settings file is written last as a commit marker."""
    path = storage.next_numbered_path(spark, folder, _VERSION_PREFIX)
    df.write.parquet(path)
    storage.write_bytes(
        spark, f"{path}/{_SETTINGS_FILE}", json.dumps(settings).encode()
    )


def load_table(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    for version in reversed(storage.list_entry_numbers(spark, folder, _VERSION_PREFIX)):
        path = f"{folder}/{_VERSION_PREFIX}{version}"
        if storage.exists(spark, settings_path := f"{path}/{_SETTINGS_FILE}"):
            return spark.read.parquet(path), json.loads(
                storage.read_bytes(spark, settings_path)
            )
    raise FileNotFoundError(f"no model has been saved in {folder}")
