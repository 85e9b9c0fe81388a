"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints are within a radius if and only if their Hamming balls of half that radius
intersect. Each fingerprint therefore emits every variant in its ball, a shuffle groups equal
variants, and the colliding pairs are deduplicated and verified.

A ball of radius 2 has 2,081 variants, so one row per variant would take more space than the texts.
Instead, variants are partitioned by their leading bits, the *shard*. A fingerprint's variants in
the same shard are shuffled as one row and expanded afterwards. A shard with too many variants is
split on additional bits. Splitting always terminates, because the number of fingerprints that emit
any one variant is bounded by the size of a ball.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    shiftrightunsigned,
)

from formcast.llm.arrays import balanced_slices, find_run_starts
from formcast.llm.components import build_spanning_stars
from formcast.operators.skew import broadcast_if_small

VARIANTS_PER_SHARD = 2**21

# Number of trailing bits excluded from the shard key, initially and after each split.
_FREE_BITS = (52, 44, 36, 24, 12, 0)
_SORT_BATCH_SIZE = 2**17


def generate_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all signed 64-bit masks that flip at most ``max_flips`` of the given bits."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    masks = [sum(1 << bit for bit in subset) for subset in subsets]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_sizes(num_bits: int, radius: int) -> np.ndarray:
    """Return the size of the Hamming ball for each radius from 0 to ``radius``."""
    return np.cumsum([comb(num_bits, flips) for flips in range(radius + 1)])


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int8)


def _emit_variants(
    fingerprints: DataFrame, half_radius: int, max_shard_variants: int
) -> DataFrame:
    """Encode each fingerprint's Hamming ball as (``free``, ``shard``, ``fingerprint``) rows.

    A row represents all variants obtained by applying the flips not used in the shard key to the
    ``free`` trailing bits.
    """
    remaining_flips = half_radius - bit_count("flips")
    rows = fingerprints.select("fingerprint", lit(0).cast("long").alias("flips"))
    finalized_dfs = []
    for prev_free_bits, free_bits in zip((64, *_FREE_BITS), _FREE_BITS):
        masks = array(
            *[
                lit(generate_flip_masks(range(free_bits, prev_free_bits), n))
                for n in range(half_radius + 1)
            ]
        )
        flips = col("flips").bitwiseOR(col("mask"))
        rows = rows.select(
            "fingerprint", "flips", explode(masks[remaining_flips]).alias("mask")
        ).select(
            shiftrightunsigned(flips.bitwiseXOR(col("fingerprint")), free_bits).alias(
                "shard"
            ),
            lit(free_bits).alias("free"),
            "fingerprint",
            flips.alias("flips"),
        )
        if not free_bits:
            break
        variant_count = F.sum(
            lit(_hamming_ball_sizes(free_bits, half_radius))[remaining_flips]
        ).alias("load")
        shard_sizes = rows.groupBy("shard").agg(variant_count)
        skewed_shards = broadcast_if_small(
            shard_sizes.filter(col("load") > max_shard_variants).select("shard")
        )
        if not skewed_shards.count():
            break
        finalized_dfs.append(rows.join(skewed_shards, "shard", "left_anti"))
        rows = rows.join(skewed_shards, "shard", "left_semi")
    return reduce(DataFrame.unionByName, finalized_dfs, rows).select(
        "free", "shard", "fingerprint"
    )


def _batch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (free, shard, fingerprint) rows into complete shards with equal ``free``."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, np.column_stack([c.to_numpy() for c in batch.columns])]
        )
        *earlier, last = np.split(rows, find_run_starts(rows[:, 0])[1:])
        complete, pending = np.split(last, find_run_starts(last[:, 1])[-1:])
        yield from filter(len, [*earlier, complete])
    if len(pending):
        yield pending


def _expand_variants(
    rows: np.ndarray, masks: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand rows into arrays of variants and their source fingerprints, a few shards at a time."""
    free_bits = rows[0, 0]
    shards = rows[:, 1]
    fingerprints = rows[:, 2]
    centres = (shards << free_bits) | (fingerprints & ((1 << free_bits) - 1))
    remaining_flips = len(masks) - 1 - _hamming_distance(centres, fingerprints)
    offsets = np.append(find_run_starts(shards), len(rows))
    shard_sizes = np.add.reduceat(
        np.array([len(m) for m in masks])[remaining_flips], offsets[:-1]
    )
    for batch in balanced_slices(shard_sizes, _SORT_BATCH_SIZE):
        indices = np.arange(offsets[batch.start], offsets[batch.stop])
        groups = [
            (indices[remaining_flips[indices] == flips], mask)
            for flips, mask in enumerate(masks)
        ]
        yield (
            np.concatenate(
                [(centres[group, None] ^ mask).ravel() for group, mask in groups]
            ),
            np.concatenate(
                [np.repeat(fingerprints[group], len(mask)) for group, mask in groups]
            ),
        )


def _canonical_variant(smaller: np.ndarray, larger: np.ndarray) -> np.ndarray:
    """Return the only variant allowed to emit each pair, which deduplicates collisions.

    This is ``smaller`` with the lower half of the pair's differing bits flipped.
    """
    num_flips = _hamming_distance(smaller, larger) // 2
    diff_bits = smaller ^ larger
    for step in range(num_flips.max(initial=0)):
        diff_bits = np.where(step < num_flips, diff_bits & (diff_bits - 1), diff_bits)
    return larger ^ diff_bits


def _find_colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return verified pairs of fingerprints that share a variant, deduplicated across variants.

    Each variant pairs its fingerprints only with its hub, the smallest fingerprint within
    ``radius // 2`` of it. This preserves connectivity: if a matching pair's canonical variant has a
    different hub, that hub is smaller than both and within the radius of both, and the same
    argument applies to those two pairs.
    """
    order = np.argsort(variants)
    duplicates = np.flatnonzero(np.diff(variants[order]) == 0)
    colliding = order[np.union1d(duplicates, duplicates + 1)]
    variants = variants[colliding]
    fingerprints = fingerprints[colliding]
    starts = find_run_starts(variants)
    hub_candidates = np.where(
        _hamming_distance(variants, fingerprints) <= radius // 2,
        fingerprints,
        np.iinfo(np.int64).max,
    )
    hubs = np.repeat(
        np.minimum.reduceat(hub_candidates, starts),
        np.diff(starts, append=len(variants)),
    )
    is_canonical = (hubs < fingerprints) & (
        variants == _canonical_variant(hubs, fingerprints)
    )
    return np.column_stack([fingerprints, hubs])[
        is_canonical & (_hamming_distance(hubs, fingerprints) <= radius)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_shard_variants: int = VARIANTS_PER_SHARD
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column and is read more than
    once. Each task reduces its pairs to a spanning forest, so a dense cluster never emits all its
    pairs. ``max_shard_variants`` bounds memory per task and does not affect the components.
    """
    half_radius = (radius + 1) // 2

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mask_cache = {}
        for rows in _batch_by_shard(batches):
            free_bits = rows[0, 0]
            if free_bits not in mask_cache:
                mask_cache[free_bits] = [
                    generate_flip_masks(range(free_bits), flips)
                    for flips in range(half_radius + 1)
                ]
            pairs = [
                _find_colliding_pairs(*expanded, radius)
                for expanded in _expand_variants(rows, mask_cache[free_bits])
            ]
            edges = build_spanning_stars(np.concatenate(pairs))
            yield pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})

    return (
        _emit_variants(fingerprints, half_radius, max_shard_variants)
        .repartition("free", "shard")
        .sortWithinPartitions("free", "shard")
        .mapInArrow(find_partition_edges, "high long, low long")
    )
