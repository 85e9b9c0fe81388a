import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id, when

from formcast.operators.skew import (
    deduplicate_stream_by_id,
    salted_join,
    join_summaries,
    prefilter_by_keys,
)
from tests.compare import assert_rows_equal

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with half its rows on one key, in a session with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return session.range(0, NUM_ROWS, 1, 8).withColumn("key", key)


def max_partition_size(df, salts: int) -> int:
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], salts=salts)
    counts_df = joined_df.groupBy("key", spark_partition_id()).agg(
        count_distinct("id").alias("rows")
    )
    sizes = [row.rows for row in counts_df.collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes)


def test_salting_distributes_hot_key(lopsided):
    assert max_partition_size(lopsided, salts=32) < NUM_ROWS / 6


def test_aqe_splits_hot_key_joined_to_aggregate(lopsided):
    conf = lopsided.sparkSession.conf
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    assert max_partition_size(lopsided, salts=1) < NUM_ROWS / 6


def test_join_summaries_keeps_hot_key_rows_distributed(lopsided):
    joined_df = join_summaries(
        lopsided, lopsided.groupBy("key").count(), ["key"], "count", hot_keys=9
    )
    by_partition = joined_df.groupBy("count", spark_partition_id())
    partition_counts = by_partition.agg(count("*").alias("rows")).collect()
    assert {row["count"] for row in partition_counts} == {
        NUM_ROWS // 2,
        NUM_ROWS // 1000,
    }
    assert (
        sum(row.rows for row in partition_counts) == NUM_ROWS
        and max(row.rows for row in partition_counts) < NUM_ROWS / 6
    )


def test_prefilter_broadcasts_keys_only_within_limit(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "team string")
    keys_df = spark.createDataFrame([("a",), ("a",), ("z",)], "team string")
    assert_rows_equal(prefilter_by_keys(df, keys_df), [("a",)])
    assert prefilter_by_keys(df, keys_df, limit=10) is df


def test_deduplication_keeps_one_row_per_key_under_skew(lopsided):
    deduplicated_df = deduplicate_stream_by_id(lopsided.select("key"), "key")
    assert_rows_equal(deduplicated_df, [(key,) for key in [0, *range(1, 1000, 2)]])
