"""SparkSession setup for the CLI, and utilities that work with any session."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

R = TypeVar("R")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Jobs and stream restarts run similar plans, so cache more of the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each running task holds several off-heap copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}
# Target maximum row count for a task that hashes or sorts full rows.
ROWS_PER_TASK = 250_000

# An extra shuffle only pays off when a task scans more rows than this.
_MAX_SCAN_ROWS = 8 * ROWS_PER_TASK
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# In memory, rows take about 20x their Parquet size and 3x their shuffle size.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}


def build_session(app_name: str = "formcast") -> SparkSession:
    """Build a session whose master, memory and shuffle partitions come from ``spark-submit``.

    ``SPARK_CONF`` only tunes performance; every job also works in a session without it.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_barrier_slots(spark: SparkSession) -> int:
    """Return the maximum number of concurrent barrier tasks, or 0 under dynamic allocation."""
    context = spark.sparkContext._jsc.sc()
    if context.conf().getBoolean("spark.dynamicAllocation.enabled", False):
        return 0
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a session with a copy of the config, which can be changed without affecting other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def with_bounded_task_size(spark: SparkSession, n_rows: int) -> SparkSession:
    """Clone the session, capping partition size and scaling shuffle partitions with ``n_rows``.

    The original session is not modified, since other jobs may be using it.
    """
    session = clone_session(spark)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, max_bytes in _PARTITION_SIZE_CONF.items():
        session.conf.set(key, min(parse_bytes(spark.conf.get(key)), max_bytes))
    n_partitions = max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))
    for key in (_INITIAL_PARTITIONS_KEY, "spark.sql.shuffle.partitions"):
        session.conf.set(key, n_partitions)
    return session


def repartition_large_scans(df: DataFrame) -> DataFrame:
    """Hash-repartition the DataFrame if any input partition exceeds ``_MAX_SCAN_ROWS``.

    No Spark setting can split a Parquet row group. The hash includes the source partition ID,
    so duplicate rows read by different tasks stay distributed.
    """
    partition_id = spark_partition_id()
    (max_partition_rows,) = df.groupBy(partition_id).count().agg(F.max("count")).first()
    if (max_partition_rows or 0) <= _MAX_SCAN_ROWS:
        return df
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), partition_id, *df.columns
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], R]], max_workers: int = 4
) -> list[R]:
    """Run independent Spark jobs concurrently in the caller's job group; return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
