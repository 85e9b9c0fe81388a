"""Backfill a streaming job from historical data, after which it can continue with live data."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from formcast.functions.bins import bin_number
from formcast.session import run_concurrently
from formcast.sources import storage
from formcast.sources.tables import read_table
from formcast.streaming.job import StreamJob

DEFAULT_PERIODS = 3
_ARRIVAL_COLUMNS = {
    "box_scores": "received_at",
    "forecast_log": "issued_at",
    "feed_responses": "response_id",
}


def backfill(
    job: StreamJob, data_dir: str, input_dir: str, n_periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Replay the job's input tables in arrival order and return its final result.

    History is split into equal-length periods. After each is published, the job resumes from its
    checkpoint and processes all available data. A rerun skips periods that are already published.
    """
    spark = job.spark
    staging_dir = f"{job.history}/_staged-{uuid.uuid4().hex}"

    def stage_table(table: str) -> None:
        df = read_table(spark, data_dir, table)
        _write_periods(
            df,
            _ARRIVAL_COLUMNS[table],
            job.inputs[table],
            n_periods,
            f"{staging_dir}/{table}",
        )

    run_concurrently(spark, [partial(stage_table, table) for table in job.inputs])
    for period in range(1, n_periods + 1):
        for table in job.inputs:
            target_path = f"{job.history}/{table}/period-{period}"
            if not storage.exists(spark, target_path):
                storage.publish(
                    spark, f"{staging_dir}/{table}/period={period}", target_path
                )
        job.run(input_dir)
    return job.result()


def _write_periods(
    df: DataFrame,
    arrival_col: str,
    columns: Sequence[str],
    n_periods: int,
    output_dir: str,
) -> None:
    """Write ``columns`` to one subdirectory per period. A period without rows gets an empty file.

    Each period is written from a separate scan, because ``partitionBy`` would sort all of a task's rows.
    """
    is_timestamp = df.schema[arrival_col].dataType.typeName() == "timestamp_ntz"
    arrival = (
        col(arrival_col).cast("timestamp") if is_timestamp else col(arrival_col)
    ).cast("double")
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    period = bin_number(
        arrival, lit(min_arrival or 0.0), lit(max_arrival or 0.0), n_periods
    )
    write_jobs = [
        partial(
            df.filter(period == n).select(*columns).write.parquet,
            f"{output_dir}/period={n}",
        )
        for n in range(1, n_periods + 1)
    ]
    run_concurrently(df.sparkSession, write_jobs)
