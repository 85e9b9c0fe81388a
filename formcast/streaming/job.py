"""Base class and helpers for streaming jobs: file sources, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formcast.schemas import TABLES, select_fields
from formcast.session import is_local, get_task_slots
from formcast.sources.keyed_table import KeyedTable, Layout
from formcast.sources.storage import make_folder

MAX_BATCH_BYTES = 64 * 2**30

# Raise maxFileAge: by default Spark ignores files more than a week older than the newest file.
_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``inbox/<table>/`` and write to ``folder``.

    On restart, Spark replays the uncommitted micro-batch. Every job writes idempotently, so no
    data is lost or double-counted.
    """

    inputs: Mapping[str, Sequence[str]]
    """The columns to read from each input table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        # Other jobs may share the inbox, so backfilled rows go to a job-specific directory.
        self.history = f"{folder}/history"

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, given one stream per input table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def table(
        self, name: str, keys: Sequence[str], layout: Layout = Layout()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, layout)

    def append_to(self, name: str, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as "1 minute", or else availableNow."""

        def read_stream(table: str, root: str) -> DataFrame:
            make_folder(self.spark, f"{root}/{table}")
            return (
                self.spark.readStream.schema(
                    select_fields(TABLES[table], self.inputs[table])
                )
                .options(**_SOURCE_OPTIONS, maxBytesPerTrigger=max_batch_bytes)
                .parquet(f"{root}/{table}")
            )

        streams = [
            read_stream(table, self.history).union(read_stream(table, inbox))
            for table in self.inputs
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.folder}/_checkpoints"
        with _SETTINGS_LOCK, _with_default_settings(
            self.spark, _get_state_settings(self.spark)
        ):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, sink in self.sinks(*streams).items()
            ]

    def run(
        self,
        inbox: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        """Start the queries and await termination. If one fails, the others are stopped."""
        queries = self.start(inbox, interval, max_batch_bytes)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


def foreach_update_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new rows or updated aggregates to ``process_batch``."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with one shuffle partition per task slot in local mode.

    Each shuffle partition opens its own state store, so the default of 200 is excessive locally.
    """
    local_settings = {"spark.sql.shuffle.partitions": str(get_task_slots(spark))}
    return _STATE_SETTINGS | (local_settings if is_local(spark) else {})


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. Queries copy the config when they start."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
