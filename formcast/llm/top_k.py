"""Exact top-k inner product search using Fagin's threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A task
sorts a shard's vectors by each dimension and runs the algorithm for each query in a block. The
union of the per-shard top ``k`` contains the global top ``k``, so the merged result is exact.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    format_string,
    least,
    lit,
    raise_error,
    when,
)

from formcast.llm.vectors import (
    INT64_INFO,
    split_by_magnitude,
    log2_norms,
    to_padded_matrices,
    search_grid,
    quantize_vectors,
)
from formcast.operators.ranking import top_n_per_key
from formcast.operators.reuse import checkpoint_rows

SCALE = 1024
SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_INITIAL_DEPTH = 16
# The bound can exceed 64 bits, so it is summed in doubles and padded to cover the rounding error.
_BOUND_MARGIN = 1e-9


def quantize(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantized to ``floor(scale * x)`` for exact scoring.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors of
    any magnitude are kept. Extra columns are ignored.
    """
    vectors_df = embeddings.select(
        embeddings[id_col].cast("long"), embeddings[vector_col]
    )
    return quantize_vectors(vectors_df.toDF("vec_id", "vector"), scale)


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast two matrices to the fastest dtype in which all their inner products are exact."""
    required_bits = sum(log2_norms(matrix).max() for matrix in matrices)
    for dtype, exact_bits in {np.float32: 23, np.float64: 52, np.int64: 62}.items():
        if required_bits < exact_bits:
            return [matrix.astype(dtype) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


class SortedLists:
    """An index of a shard's vectors, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self.scored = 0
        """How many inner products were computed so far."""

    def top(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return (query id, id, score) rows for the top ``k`` vectors, excluding the query's id.

        Each list is scanned descending for a positive query weight and ascending otherwise. The
        scan depth doubles each round, and every newly seen vector is scored in full. The weighted
        sum of the components at the current depth is an upper bound on any unseen score, so the
        scan stops once that bound is below the kth score. An equal bound is not enough, as an
        unseen vector could tie and have a smaller id.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        weights = query[dimensions].astype(np.float64)
        list_indices = dimensions + len(query) * (weights > 0)
        unseen = self._ids != query_id
        score_dtype = object if query.dtype == object else np.int64
        ids = np.empty(0, np.int64)
        scores = np.empty(0, score_dtype)
        depth = 0
        while unseen.any():
            scanned = self._lists[list_indices, depth : max(2 * depth, _INITIAL_DEPTH)]
            depth += scanned.shape[1]
            scanned_mask = np.zeros_like(unseen)
            scanned_mask[scanned] = True
            new_indices = np.flatnonzero(scanned_mask & unseen)
            unseen[new_indices] = False
            self.scored += len(new_indices)
            kth_score = scores[-1] if len(scores) == k else -np.inf
            products = (self._vectors.take(new_indices, axis=0) @ query).astype(
                score_dtype
            )
            ids = np.append(ids, self._ids[new_indices[products >= kth_score]])
            scores = np.append(scores, products[products >= kth_score])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            frontier = weights * self._vectors[scanned[:, -1], dimensions]
            upper_bound = frontier.sum() + _BOUND_MARGIN * np.abs(frontier).sum()
            if len(scores) == k and float(upper_bound) < int(scores[-1]):
                break
        return np.column_stack([np.full(len(ids), query_id), ids, scores])


def _shard_top_k(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    left, right = to_padded_matrices(block["vector"], shard["vector"])
    for query_idx, candidate_idx in product(
        split_by_magnitude(left), split_by_magnitude(right)
    ):
        queries, candidates = _cast_to_exact_dtype(
            left[query_idx], right[candidate_idx]
        )
        sorted_lists = SortedLists(ids[candidate_idx], candidates)
        yield from (
            sorted_lists.top(*query, k) for query in zip(query_ids[query_idx], queries)
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs must come from ``quantize``. Ties are broken by the smaller id. Candidates with the
    query's id are excluded, and a query has fewer than ``k`` results only if fewer candidates
    remain. Duplicate candidate rows are ranked separately. Queries are deduplicated by id, keeping
    the minimum vector. Shorter vectors are zero-padded. An empty input gives an empty result.
    Scores are exact at any magnitude, and the job fails only if a returned score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = checkpoint_rows(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    candidate_counts = checkpoint_rows(candidates.groupBy("vec_id", "vector").count())
    num_blocks = max(ceil(queries_df.count() / block_rows), 1)
    num_shards = max(ceil(candidate_counts.count() / shard_rows), 1)
    # Cap duplicates at k, since no more than that can appear in any query's top k.
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    candidates_df = candidate_counts.select("vec_id", explode(copies).alias("vector"))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [np.empty((0, 3), np.int64), *_shard_top_k(block, shard, k)]
        )
        clipped = matches.clip(INT64_INFO.min, INT64_INFO.max)
        columns = (
            np.column_stack([clipped, np.sign(matches - clipped)[:, -1]])
            .astype(np.int64)
            .T
        )
        return pa.table(
            list(columns), names=["query_id", "vec_id", "score", "overflow"]
        )

    schema = "query_id long, vec_id long, score long, overflow long"
    matches = search_grid(
        queries_df, candidates_df, num_blocks, num_shards, search_shard, schema
    )
    ranked_df = top_n_per_key(
        matches, ["query_id"], [desc("overflow"), desc("score"), "vec_id"], k, "rank"
    )
    overflow_error = raise_error(
        format_string("a score of %d exceeds 64 bits", "query_id")
    )
    score = when(col("overflow") == 0, col("score")).otherwise(overflow_error)
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))
