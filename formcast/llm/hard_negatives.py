"""Hard negative mining for contrastive training. A hard negative has a different label and scores
almost as high as a true positive, but not so high that it is likely to be mislabelled.

Anchor blocks are cross-joined with shards of all rows twice: first to find the positives, then to
find the negatives for each positive. Each task computes exact scores with ``residues`` and keeps
the top N rows per score range. The per-shard results contain the global top N, so merging is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, inf, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    format_string,
    length,
    raise_error,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from formcast.llm import residues
from formcast.llm.vectors import (
    INT64_INFO,
    split_by_magnitude,
    to_padded_matrices,
    search_grid,
    quantize_vectors,
)
from formcast.operators.ranking import top_n_per_key
from formcast.operators.reuse import checkpoint_rows

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_SCORE_BATCH_SIZE = 2**18
_POSITIVES_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "positive_id": pa.int64(),
        "digits": pa.string(),
        "order": pa.int64(),
    }
)
_NEGATIVES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
        pa.int64(),
    )
)

ScoreRanges = list[tuple[float, float]]


def _iter_score_tiles(
    anchors: pa.Table, rows: pa.Table, same_label: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Yield (anchor indices, row indices, scores, exclusive upper bound on scores) for each tile.

    With ``same_label``, rows whose label matches no anchor in the tile are not scored.
    """
    left, right = to_padded_matrices(anchors["vector"], rows["vector"])
    anchor_labels = anchors["label"].to_numpy()
    row_labels = rows["label"].to_numpy()
    for anchor_idx, row_idx in product(
        split_by_magnitude(left), split_by_magnitude(right)
    ):
        anchor_idx = anchor_idx[np.argsort(anchor_labels[anchor_idx])]
        primes = residues.select_primes(left[anchor_idx], right[row_idx])
        shard = residues.to_residues(right[row_idx], primes)
        batch_size = max(_SCORE_BATCH_SIZE // len(row_idx), 1)
        for batch_idx in np.split(
            anchor_idx, range(batch_size, len(anchor_idx), batch_size)
        ):
            row_filter = (
                np.isin(row_labels[row_idx], anchor_labels[batch_idx])
                if same_label
                else slice(None)
            )
            block = residues.to_residues(left[batch_idx], primes)
            scores = residues.compute_inner_products(
                block, shard[:, row_filter], primes
            )
            yield batch_idx, row_idx[row_filter], scores, prod(primes)


def top_n_in_score_ranges(
    anchors: pa.Table,
    rows: pa.Table,
    same_label: bool,
    get_ranges: Callable[[int], ScoreRanges],
    n: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (anchor index, range index, id, score) for the top ``n`` rows per anchor and range.

    A range is an inclusive (min, max) pair of scores. Each score is packed with the row's rank by
    id into one sort key, so a single sort covers all of an anchor's ranges, regardless of ties.
    """
    rows = rows.sort_by("vec_id")
    (anchor_ids, ids), (anchor_labels, labels) = (
        [table[name].to_numpy() for table in (anchors, rows)]
        for name in ("vec_id", "label")
    )
    for anchor_idx, row_idx, scores, score_bound in _iter_score_tiles(
        anchors, rows, same_label
    ):
        width = len(row_idx)
        descending_ids = ids[row_idx][::-1].tolist()
        keys = scores.astype(
            np.int64 if (score_bound + 2) * width < INT64_INFO.max else object,
            copy=False,
        )
        eligible = (anchor_labels[anchor_idx, None] == labels[row_idx]) == same_label
        keys[~eligible | (anchor_ids[anchor_idx, None] == ids[row_idx])] = (
            -score_bound - 1
        )
        keys *= width
        keys += np.arange(width)[::-1]
        keys.sort(axis=1)
        for anchor, sorted_keys in zip(anchor_idx.tolist(), keys):
            for range_idx, score_range in enumerate(get_ranges(anchor)):
                low, high = (
                    min(max(limit, -score_bound), score_bound) for limit in score_range
                )
                start, end = sorted_keys.searchsorted(
                    np.array([low, high + 1], keys.dtype) * width
                )
                for key in sorted_keys[max(start, end - n) : end].tolist():
                    yield anchor, range_idx, descending_ids[key % width], key // width


def _to_arrow_table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)) or [[]] * len(schema), schema)


def _int64_or_none(score: int) -> int | None:
    return score if INT64_INFO.min <= score <= INT64_INFO.max else None


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines triplets, scoring each row by its inner product with the anchor after quantizing every
    component x to ``floor(scale * x)``. Rows rank by descending score, then by ascending id.

    An anchor's positives are the top ``positives`` other rows with the same label. Each positive's
    negatives are the top ``negatives`` rows with a different label that score from ``min_percent``
    to ``max_percent`` of its score. A positive with a score below zero therefore has no negatives.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    shard_rows: int = SHARD_ROWS
    block_rows: int = BLOCK_ROWS

    def __post_init__(self):
        if (
            not 0 <= self.min_percent < self.max_percent
            or min(self.positives, self.negatives) < 1
        ):
            raise ValueError(
                "mining needs a rising range of percentages and at least one row each"
            )

    def _usable(
        self, embeddings: DataFrame, columns: tuple[str, str, str]
    ) -> DataFrame:
        key, label, vector = (embeddings[name] for name in columns)
        rows = embeddings.where(label.isNotNull()).select(
            key.cast("long"), label, vector
        )
        quantized = quantize_vectors(rows.toDF("vec_id", "label", "vector"), self.scale)
        min_row = F.min(struct("label", "vector")).alias("row")
        return checkpoint_rows(
            quantized.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")
        )

    def _positives_in(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """Find candidate positives. Scores may overflow int64, so ``digits`` holds them as text."""
        ids = anchors["vec_id"].to_pylist()
        top_rows = top_n_in_score_ranges(
            anchors, rows, True, lambda _: [(-inf, inf)], self.positives
        )
        records = (
            (
                ids[anchor],
                row_id,
                str(score),
                min(max(score, INT64_INFO.min), INT64_INFO.max),
            )
            for anchor, _, row_id, score in top_rows
        )
        return _to_arrow_table(records, _POSITIVES_SCHEMA)

    def _negatives_in(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids = anchors["vec_id"].to_pylist()
        positive_ids = anchors["positive_id"].to_pylist()
        scores = [list(map(int, digits)) for digits in anchors["digits"].to_pylist()]

        def get_ranges(anchor: int) -> ScoreRanges:
            min_pct = self.min_percent
            max_pct = self.max_percent
            return [
                (-(-min_pct * score // 100), max_pct * score // 100)
                for score in scores[anchor]
            ]

        records = (
            (
                ids[i],
                positive_ids[i][range_idx],
                row_id,
                _int64_or_none(scores[i][range_idx]),
                _int64_or_none(score),
            )
            for i, range_idx, row_id, score in top_n_in_score_ranges(
                anchors, rows, False, get_ranges, self.negatives
            )
        )
        return _to_arrow_table(records, _NEGATIVES_SCHEMA)

    def mine(
        self,
        anchors: DataFrame,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        label_col: str = "label",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and scores per triplet.

        Rows of either input are dropped if the id, label or vector is null, or if a component is
        null or non-finite. Rows are deduplicated by id, keeping the smallest (label, vector).
        Shorter vectors are zero-padded. Vectors of any magnitude are scored exactly, and the job
        fails only if a returned score overflows int64. Extra columns are ignored, and an empty
        input gives an empty result.
        """
        columns = id_col, label_col, vector_col
        anchors_df = self._usable(anchors, columns)
        corpus_df = self._usable(embeddings, columns)
        num_blocks = max(ceil(anchors_df.count() / self.block_rows), 1)
        num_shards = max(ceil(corpus_df.count() / self.shard_rows), 1)

        def search(
            queries_df: DataFrame, search_fn: Callable, schema: pa.Schema
        ) -> DataFrame:
            def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
                return search_fn(block, shard)

            ddl = from_arrow_schema(schema).toDDL()
            return search_grid(
                queries_df, corpus_df, num_blocks, num_shards, search_cell, ddl
            )

        order_by = [
            desc("order"),
            desc(length("digits")),
            desc("digits"),
            "positive_id",
        ]
        candidates = search(anchors_df, self._positives_in, _POSITIVES_SCHEMA)
        positives = (
            top_n_per_key(candidates, ["anchor_id"], order_by, self.positives, "rank")
            .groupBy(col("anchor_id").alias("vec_id"))
            .agg(collect_list(struct("positive_id", "digits")).alias("found"))
            .select("vec_id", "found.positive_id", "found.digits")
        )
        anchors_with_positives = checkpoint_rows(anchors_df.join(positives, "vec_id"))
        candidates = search(
            anchors_with_positives, self._negatives_in, _NEGATIVES_SCHEMA
        )
        order_by = [desc_nulls_first("negative_score"), "negative_id"]
        triplets = top_n_per_key(
            candidates, ["anchor_id", "positive_id"], order_by, self.negatives, "rank"
        )
        overflow_error = raise_error(
            format_string("a score of %d exceeds 64 bits", "anchor_id")
        )
        scores = [
            coalesce(name, overflow_error).alias(name)
            for name in _NEGATIVES_SCHEMA.names[-2:]
        ]
        return triplets.select(
            "anchor_id", "positive_id", "rank", "negative_id", *scores
        )
