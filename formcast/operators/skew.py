"""Skew-tolerant joins and deduplication for data with hot keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from formcast.operators.reuse import checkpoint_rows
from formcast.session import get_shuffle_partitions

SUMMARY_SALT_BUCKETS = 32
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
MAX_HOT_KEYS = 2**15
_ROW_OVERHEAD_BYTES = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = 1,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting so that a hot key spans several tasks.

    Each key's rows are distributed over ``salts`` replicas of its lookup row, which suits small
    lookup tables. Even one salt helps: adaptive query execution (AQE) splits a skewed partition
    only if the join has its own shuffles, not if it shares one with an aggregate on the same keys.
    """
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*(df.columns if salts > 1 else on)), salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by the keys, if any, and let AQE balance the partition sizes.

    Stateful streams run without AQE. Their micro-batches are bounded and get a plain repartition.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *keys)
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def estimate_broadcast_size(df: DataFrame) -> int:
    """Conservatively estimate the size in bytes of ``df`` as the build side of a hash join."""
    row_text = concat_ws("", *[df[name].cast("string") for name in df.columns])
    return df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and mark it for broadcast if its estimated size is at most ``limit`` bytes.

    Larger inputs use a sort-merge join, where AQE splits skewed partitions.
    """
    checkpointed_df = checkpoint_rows(df)
    return (
        broadcast(checkpointed_df)
        if estimate_broadcast_size(checkpointed_df) <= limit
        else checkpointed_df.hint("merge")
    )


def join_summaries(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join materialized rows to their narrow per-key aggregates, with row counts in ``count_col``.

    A key is hot if it has more than 1 / ``hot_keys`` of the rows, so fewer than ``hot_keys`` keys
    qualify. Their aggregates are broadcast, so their rows are never shuffled and no shuffled key
    can overload a task.
    """
    summary_df = checkpoint_rows(summary_df)
    is_hot = col(count_col) > df.count() // hot_keys
    hot_summary_df = broadcast(summary_df.filter(is_hot))
    non_hot_df = df.join(hot_summary_df, list(on), "left_anti")
    return df.join(hot_summary_df, list(on)).union(
        non_hot_df.join(summary_df.filter(~is_hot), list(on))
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Apply a broadcast semi-join on the string keys in ``keys_df`` if they fit in ``limit`` bytes.

    This only saves work before an expensive step, so a later join must still do the exact match.
    Above the limit all rows are kept, as that is cheaper than shuffling them.
    """
    distinct_keys_df = keys_df.distinct()
    (size_bytes,) = distinct_keys_df.agg(
        F.sum(octet_length(concat(*keys_df.columns)) + _ROW_OVERHEAD_BYTES)
    ).first()
    if (size_bytes or 0) > limit:
        return df
    return df.join(broadcast(distinct_keys_df), keys_df.columns, "left_semi")


def deduplicate_stream_by_id(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by an integer id, however far apart the duplicates arrive.

    Streaming deduplication has no map-side step, so a burst of duplicates would all be shuffled
    to one task. Duplicates within each Arrow batch are therefore dropped first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
