"""Training data selection for classifiers: a deterministic holdout split and bounded sampling."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    crc32,
    floor,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substr,
    when,
    xxhash64,
)

from formcast.llm.texts import encode_utf8
from formcast.operators.reuse import checkpoint_rows

log = logging.getLogger(__name__)

FOLDS = 4
HELD_OUT_FOLD = 2
_SAMPLE_KEY_RANGE = 2**53
_OVERSAMPLE_MARGIN = 100
_MIN_TEXTS = 4
_NUM_PASSAGES = 16


def is_held_out(id_col: str) -> Column:
    """Return whether a document is in the 25% test fold, or null if its id is null."""
    return crc32(col(id_col).cast("string")) % FOLDS == HELD_OUT_FOLD


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for single-process training: at most ``rows`` texts and ``text_bytes`` in total.

    Texts of any length can be sampled. To keep long texts from dominating, one that exceeds
    ``longest`` bytes, or a quarter of its label's byte budget, is reduced to evenly spaced passages
    that add up to that limit.
    """

    rows: int = 8000
    text_bytes: int = 24 * 2**20
    longest: int = 2**19


def _extract_passages(text: Column, max_bytes: int) -> Column:
    """Return the text if it fits in ``max_bytes``, otherwise evenly spaced passages from it."""
    size = octet_length(text).cast("long")
    count = min(_NUM_PASSAGES, max_bytes // _NUM_PASSAGES + 1)
    length = max_bytes // count
    starts = (floor((size - length) * n / max(count - 1, 1)) + 1 for n in range(count))
    passages = concat(
        *[substr(text, start.cast("int"), lit(length)) for start in starts]
    )
    return when(size <= max_bytes, text).otherwise(passages)


def sample_examples(
    examples: DataFrame, limits: SampleLimits, balanced: bool
) -> tuple[list, list[bytes]]:
    """Sample distinct (``label``, ``text``) rows at random and return their labels and texts.

    If ``balanced``, the sample is stratified: each label gets an equal share of ``limits`` and so
    has at least one example. Raises ``ValueError`` if there are more labels than the limits allow.
    The sampling key (``lot``) is a hash of the row's content, so the sample does not depend on row
    order or partitioning. Rows with a null label are excluded.
    """
    stratum = (col("label") if balanced else lit(0)).alias("stratum")
    sample_key = (
        pmod(xxhash64("label", "text"), lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
    )
    labelled = examples.filter(isnotnull("label"))
    rows = labelled.select(
        stratum, "label", encode_utf8("text").alias("text")
    ).withColumn("lot", sample_key)
    size = octet_length("text").alias("size")
    keys = checkpoint_rows(rows.select("stratum", "lot", size).distinct())
    max_labels = min(limits.rows, limits.text_bytes // _MIN_TEXTS)
    counts = dict(keys.groupBy("stratum").count().take(max_labels + 1))
    if len(counts) > max_labels:
        raise ValueError(f"{limits} cannot hold every label")
    if not counts:
        log.warning("there is no labelled text to learn from")
        return [], []
    max_rows = limits.rows // len(counts)
    max_bytes = limits.text_bytes // len(counts)
    max_text_bytes = min(limits.longest, max_bytes // _MIN_TEXTS)

    # Prefilter on the sampling key before ranking, so that no task receives all rows of a label.
    stratum_sizes = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    candidates = keys.filter(
        col("lot") * stratum_sizes[col("stratum")] < 2 * max_rows + _OVERSAMPLE_MARGIN
    )
    window = Window.partitionBy("stratum").orderBy("lot")
    running_bytes = F.sum(least("size", lit(max_text_bytes))).over(window)
    within_limits = (F.count("*").over(window) <= max_rows) & (
        running_bytes <= max_bytes
    )
    sampled_keys = (
        candidates.withColumn("within", within_limits).filter("within").select("lot")
    )
    texts = rows.join(broadcast(sampled_keys), "lot").withColumn(
        "text", _extract_passages(rows.text, max_text_bytes)
    )
    sample = texts.distinct().toArrow().sort_by("lot")
    return sample["label"].to_pylist(), sample["text"].to_pylist()
