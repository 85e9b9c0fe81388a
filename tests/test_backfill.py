import pyarrow as pa
from pyspark.sql import DataFrameWriter

from formcast.streaming.backfill import _write_periods
from tests.compare import assert_rows_equal


def test_write_periods_avoids_partition_by_sort(spark, folder, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    df = spark.createDataFrame(
        pa.table({"at": [9, 0, 1, 1, None], "value": [4, 1, 2, 2, 5]})
    )
    _write_periods(df, "at", ["value"], 3, folder)
    for period, values in enumerate([[1, 2, 2], [], [4, 5]], start=1):
        assert_rows_equal(
            spark.read.parquet(f"{folder}/period={period}"), list(zip(values))
        )
