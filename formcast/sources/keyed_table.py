"""Merge-on-read upserts for plain Parquet, which has no native MERGE."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from formcast.operators.ranking import latest_per_key
from formcast.operators.skew import salted_join, rebalance
from formcast.session import get_shuffle_partitions
from formcast.sources import storage

# Maps a partition to the parts that contain its rows, oldest first.
_Stacks = Mapping[str, Sequence[str]]

_COMMIT, _PARTITION = "commit-", "_partition"
_MONTHS_PER_YEAR = 12


@dataclass(frozen=True)
class Layout:
    """Partitions a table by a hash of the key columns ``by`` and by the month of the key ``day``.

    A lookup on all of these columns benefits from partition pruning. The number of ``buckets`` is
    fixed when the table is first written. By default the table, or each year of a date-partitioned
    table, gets about as many partitions as there are shuffle partitions.
    """

    by: Sequence[str] = ()
    day: str | None = None
    buckets: int | None = None

    @property
    def columns(self) -> set[str]:
        return {*self.by, self.day} - {None}

    def sized(self, spark: SparkSession) -> "Layout":
        default_buckets = max(
            get_shuffle_partitions(spark) // (_MONTHS_PER_YEAR if self.day else 1), 1
        )
        return replace(self, buckets=self.buckets or default_buckets)

    def partition(self) -> Column:
        month = (
            year(self.day).cast("long") * _MONTHS_PER_YEAR + F.month(self.day)
            if self.day
            else 0
        )
        key_hash = xxhash64(lit(0), *[col(name).cast("string") for name in self.by])
        return (month * self.buckets + pmod(key_hash, lit(self.buckets))).cast("string")


@dataclass(frozen=True)
class _Commit:
    """Table metadata as of one commit. The defaults describe a table that has never been written."""

    keys: Sequence[str]
    layout: Layout
    number: int = 0
    batch_no: int = -1
    schema: dict | None = None
    stacks: _Stacks = field(default_factory=dict)
    last_part: str | None = None

    def touched(self) -> _Stacks:
        return {
            partition: parts
            for partition, parts in self.stacks.items()
            if parts[-1] == self.last_part
        }


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one current row per primary key. Keys must not be null.

    An upsert writes only the incoming rows, as a new part, and then a small commit file that lists
    the active parts of each partition. Readers load the latest commit and take each key's row from
    the newest part, so an interrupted write has no effect. A partition is compacted once it has
    ``max_parts`` parts. Concurrent writers are not supported, and obsolete parts are not deleted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    layout: Layout = Layout()
    max_parts: int = 12

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table with the keys and layout recorded in its latest commit."""
        commit = cls(spark, path, ())._latest()
        return cls(spark, path, commit.keys, commit.layout)

    def exists(self) -> bool:
        return self._latest().schema is not None

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        return self._latest().batch_no

    def read(self) -> DataFrame:
        """Return the current rows. Partitions with a single part are read without a shuffle."""
        commit = self._latest()
        single_part = {
            partition: parts
            for partition, parts in commit.stacks.items()
            if len(parts) == 1
        }
        multi_part = {
            partition: parts
            for partition, parts in commit.stacks.items()
            if len(parts) > 1
        }
        (df,) = self._layers(commit, single_part)
        return (
            df.unionByName(self._resolved(self._layers(commit, multi_part)))
            if multi_part
            else df
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        commit = self._latest()
        return self._layers(
            commit, dict.fromkeys(commit.touched(), [commit.last_part])
        )[0]

    def lookup(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the key columns ``on``."""
        keys_df = keys_df.select(*on)
        return self._newest(self._layers_for(self._latest(), keys_df), keys_df)

    def touched_groups(self, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match a row of the latest upsert on the key columns ``on``."""
        upserted_df = self.last_written()
        return (
            upserted_df if self._latest().number == 1 else self.lookup(upserted_df, on)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, using this instance's layout rather than the stored one."""
        empty_commit = _Commit(
            self.keys, self.layout.sized(self.spark), self._latest().number
        )
        self._commit(empty_commit, rows)

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Insert or update ``rows``, whose keys must be unique. Idempotent for a given ``batch_no``."""
        commit = self._latest()
        if batch_no is None:
            batch_no = commit.batch_no
        elif batch_no <= commit.batch_no:
            return
        if commit.schema:
            rows = rows.to(StructType.fromJson(commit.schema))
        self._commit(
            replace(commit, batch_no=batch_no, stacks=self._folded(commit)), rows
        )

    def newer_rows(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``order_by``, unless the stored row is at least as recent."""
        latest_df = latest_per_key(rows, self.keys, order_by)
        commit = self._latest()
        if not commit.stacks:
            return latest_df
        # A merge never lowers a key's order_by values, so stored versions need no deduplication here.
        stored_df = reduce(DataFrame.union, self._layers_for(commit, rows))
        if not commit.layout.day:
            # A small batch can touch every bucket, so filter by key to avoid shuffling the whole table.
            stored_df = stored_df.join(
                rows.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        prefixed_df = stored_df.toDF(*[f"_held_{name}" for name in stored_df.columns])
        key_conditions = [col(key) == col(f"_held_{key}") for key in self.keys]
        is_stale = struct(*order_by) <= struct(*[f"_held_{name}" for name in order_by])
        return latest_df.join(prefixed_df, [*key_conditions, is_stale], "left_anti")

    def merge(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert the latest row per key by ``order_by``. Safe for out-of-order or replayed batches."""
        self.upsert(self.newer_rows(rows, order_by))

    def _layers(self, commit: _Commit, parts_by_partition: _Stacks) -> list[DataFrame]:
        """Return one DataFrame per layer, oldest first. Layer n holds the nth part of each partition."""
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        paths_by_layer = [
            [] for _ in range(max(map(len, parts_by_partition.values()), default=1))
        ]
        for partition, parts in parts_by_partition.items():
            for paths, part in zip(paths_by_layer, parts):
                paths.append(f"{self.path}/{part}/{_PARTITION}={partition}")
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return [reader.parquet(*paths) for paths in paths_by_layer]

    def _layers_for(self, commit: _Commit, keys_df: DataFrame) -> list[DataFrame]:
        """Return the layers, pruned to the partitions and dates in ``keys_df``.

        Both lists are safe to collect to the driver: the bucket count and date range bound their size.
        """
        layout = commit.layout
        date_col = commit.layout.day
        if not layout.columns or not layout.columns <= set(keys_df.columns):
            return self._layers(commit, commit.stacks)
        dates_agg = collect_set(date_col) if date_col else array()
        partitions, dates = keys_df.agg(
            collect_set(layout.partition()), dates_agg
        ).first()
        layers = self._layers(
            commit, {p: commit.stacks[p] for p in partitions if p in commit.stacks}
        )
        date_literals = ", ".join(f"DATE '{date}'" for date in dates)
        return (
            [layer.filter(f"{date_col} IN ({date_literals})") for layer in layers]
            if dates
            else layers
        )

    def _newest(
        self, layers: Sequence[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        indexed_layers = [
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.union, indexed_layers)
        if keys_df is not None:
            df = salted_join(df, keys_df.distinct(), keys_df.columns, "left_semi")
        if len(layers) > 1:
            df = latest_per_key(df, self.keys, ["_layer"])
        return df.select(*layers[0].columns)

    def _resolved(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Deduplicate like ``_newest``, but only anti-join the base layer, which is by far the largest."""
        base_df, *deltas = layers
        unchanged_df = base_df.join(
            reduce(DataFrame.union, deltas), list(self.keys), "left_anti"
        )
        return self._newest(deltas).unionByName(unchanged_df)

    def _folded(self, commit: _Commit) -> _Stacks:
        """Compact partitions at ``max_parts``. Rewrite the base only if deltas reach half its row count."""
        to_compact = {
            partition: parts
            for partition, parts in commit.stacks.items()
            if len(parts) >= self.max_parts
        }
        if not to_compact:
            return commit.stacks
        base_df, *deltas = layers = self._layers(commit, to_compact)
        rewrite_base = 2 * reduce(DataFrame.union, deltas).count() >= base_df.count()
        compacted_df = self._resolved(layers) if rewrite_base else self._newest(deltas)
        part = self._write_part(compacted_df, commit.layout)
        compacted = {
            partition: [part] if rewrite_base else [parts[0], part]
            for partition, parts in to_compact.items()
        }
        return {**commit.stacks, **compacted}

    def _write_part(self, rows: DataFrame, layout: Layout) -> str:
        part = f"part-{uuid.uuid4().hex[:16]}"
        if layout.columns:
            rebalanced_df = rebalance(
                rows.withColumn(_PARTITION, layout.partition()), _PARTITION
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                *filter(None, [_PARTITION, layout.day])
            )
            sorted_df.write.partitionBy(_PARTITION).parquet(f"{self.path}/{part}")
        else:
            rows.write.parquet(f"{self.path}/{part}/{_PARTITION}=0")
        return part

    def _commit(self, parent: _Commit, rows: DataFrame) -> None:
        part = self._write_part(rows, parent.layout)
        written_partitions = storage.list_suffixes(
            self.spark, f"{self.path}/{part}", f"{_PARTITION}="
        )
        parts_by_partition = {
            **parent.stacks,
            **{p: [*parent.stacks.get(p, ()), part] for p in written_partitions},
        }
        schema = rows.schema.toNullable().jsonValue()
        commit = replace(
            parent,
            number=parent.number + 1,
            schema=schema,
            stacks=parts_by_partition,
            last_part=part,
        )
        content = json.dumps(asdict(commit)).encode()
        storage.write_bytes(self.spark, self._commit_file(commit.number), content)

    def _latest(self) -> _Commit:
        commit_numbers = storage.list_entry_numbers(
            self.spark, f"{self.path}/_commits", _COMMIT
        )
        if not commit_numbers:
            return _Commit(self.keys, self.layout.sized(self.spark))
        fields = json.loads(
            storage.read_bytes(self.spark, self._commit_file(commit_numbers[-1]))
        )
        return _Commit(**fields | {"layout": Layout(**fields["layout"])})

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{_COMMIT}{commit_number}"
