"""Integer quantization of embeddings, and search over query blocks and candidate shards."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from formcast.llm.arrays import expand_ranges

INT64_INFO = np.iinfo(np.int64)

# Every double of at least this magnitude is an integer.
_FLOAT_INTEGER_THRESHOLD = 2.0**52
_OUTLIER_NORM_THRESHOLD = 2.0**20


def quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Replace each component x of the ``vector`` column with ``floor(scale * x)``.

    The integers are stored as doubles so that they can have any magnitude. Rows are dropped only
    if ``vec_id`` or the vector is null, or a scaled component is null or not finite.
    """
    scaled_df = df.withColumn(
        "vector", transform("vector", lambda x: x.cast("double") * scale)
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    floored = transform(
        "vector",
        lambda x: when(
            F.abs(x) < _FLOAT_INTEGER_THRESHOLD, floor(x).cast("double")
        ).otherwise(x),
    )
    return scaled_df.filter(isnotnull("vec_id") & is_finite).withColumn(
        "vector", floored
    )


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = np.concatenate(lengths).max(initial=1)
    padded = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, sizes in zip(padded, columns, lengths):
        matrix[expand_ranges(0, sizes)] = pc.list_flatten(column).to_numpy()
    return padded


def log2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return log2 of each vector's L2 norm, or 0 for a zero vector.

    The product of two norms bounds the vectors' inner product and all of its partial sums.
    """
    max_abs = np.abs(vectors).max(axis=1, initial=1)
    return np.log2(max_abs) + np.log2(
        np.linalg.norm(vectors / max_abs[:, None], axis=1).clip(1)
    )


def split_by_magnitude(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the inliers by norm, then of the outliers, skipping empty groups.

    Scoring the groups separately keeps one outlier from forcing slow arithmetic on all pairs.
    """
    is_inlier = log2_norms(vectors) <= np.log2(_OUTLIER_NORM_THRESHOLD)
    return filter(len, (np.flatnonzero(is_inlier), np.flatnonzero(~is_inlier)))


def search_grid(
    queries: DataFrame,
    candidates: DataFrame,
    num_blocks: int,
    num_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on every pair of a query block and a candidate shard.

    Both sides are hash-partitioned on ``vec_id`` and ``vector``, so equal vectors cause no skew.
    """

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def group_by_cell(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        bucketed_df = df.withColumn("block", block).withColumn("shard", shard)
        cell = (col("block").cast("long") * num_shards + col("shard")).alias("cell")
        return bucketed_df.select(cell, *[col(c).alias(c) for c in df.columns]).groupBy(
            "cell"
        )

    return (
        group_by_cell(queries, hash_bucket(num_blocks), explode_buckets(num_shards))
        .cogroup(
            group_by_cell(
                candidates, explode_buckets(num_blocks), hash_bucket(num_shards)
            )
        )
        .applyInArrow(search_fn, schema)
    )
