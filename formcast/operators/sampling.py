"""Deterministic sampling and splits. Each hashes a seed and the row's key, so results do not
depend on row order or partitioning, and a retried task selects the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from formcast.session import get_shuffle_partitions

# The default seed for all sampling, and the fraction of rows held out for testing.
SEED = 42
TEST_FRACTION = 0.2
_HASH_BUCKETS = 1 << 32
_COPIES_PER_RUN = 100_000


def sampling_hash(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """Hash each key to a uniformly distributed long, independently for each ``purpose``."""
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


def with_content_key(
    df: DataFrame, output_col: str, run: int = _COPIES_PER_RUN
) -> DataFrame:
    """Add a surrogate key that hashes each row's values and its index among its duplicates.

    Duplicates are counted before the shuffle and exploded after it. Those of a very frequent row
    are exploded across many tasks, in chunks of ``run`` rows.
    """
    num_copies = col("_copies")
    chunk_start = col("_first")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    extra_chunk_starts = explode(sequence(lit(run + 1), num_copies, lit(run)))
    chunks_df = counts_df.withColumn("_first", lit(1)).union(
        counts_df.filter(num_copies > run)
        .withColumn("_first", extra_chunk_starts)
        .repartition(num_partitions, "_first")
    )
    copy_index = explode(
        sequence(chunk_start, least(chunk_start + run - 1, num_copies))
    ).alias("_copy")
    # Hashing skips nulls, so without these flags the same values in different columns would collide.
    null_flags = [isnull(column) for column in df.columns]
    key = xxhash64(*df.columns, *null_flags, "_copy").alias(output_col)
    return chunks_df.select(*df.columns, copy_index).select(key, *df.columns)


def is_sampled(keys: Sequence[str], fraction: float, seed: int, purpose: str) -> Column:
    """Return true for about ``fraction`` of the keys. Adding rows never reassigns existing ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the {purpose} share must lie between 0 and 1, not {fraction}"
        )
    return pmod(sampling_hash(keys, seed, purpose), lit(_HASH_BUCKETS)) < int(
        fraction * _HASH_BUCKETS
    )


def with_holdout(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of the keys."""
    return df.withColumn("is_test", is_sampled(keys, test_fraction, seed, "holdout"))


def with_folds(
    df: DataFrame, group_cols: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold`` from 1 to ``num_folds``, the same for all rows of a group."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    fold = pmod(sampling_hash(group_cols, seed, "fold"), lit(num_folds)) + 1
    return df.withColumn("fold", fold.cast("int"))


def sample_exact_size(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement. Tasks keep only their lowest hashes."""
    return df.orderBy(sampling_hash(keys, seed, "sample"), *keys).limit(size)
