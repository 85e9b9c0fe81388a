"""Detect and collapse repetitive spans of text, such as generation loops and spam.

Texts are read once, in batches of bounded size, with no shuffle. The search itself is implemented
in the ``minimizers`` module and finds periods of any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from formcast.llm.arrays import sizes_to_offsets
from formcast.llm.minimizers import find_runs
from formcast.llm.texts import map_texts, plain_spaces, split_at_spaces

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_DETECTION_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.binary()}
)


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detect periodic runs of words.

    A *run* is a maximal span in which words one ``period`` apart are identical, where ``period`` is
    the span's smallest period. A run is reported if it has at least ``min_words`` words and
    ``min_repeats`` full periods.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Runs can overlap or
    be nested.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "minimizers are only sure to recur in runs of at least 3 periods"
            )

    def analyse(self, texts: Sequence[bytes]) -> pa.StructArray:
        terms, codes, offsets = split_at_spaces(list(map(plain_spaces, texts)))[:3]
        runs = find_runs(codes, offsets, self.min_words, self.min_repeats)
        keep_mask = np.ones(len(codes), bool)
        for text_idx, start, length, period in runs.tolist():
            keep_mask[
                offsets[text_idx] + start + period : offsets[text_idx] + start + length
            ] = False
        words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], terms.take(codes[keep_mask])
        )
        runs_per_text = pa.ListArray.from_arrays(
            np.searchsorted(runs[:, 0], np.arange(len(offsets))),
            pa.StructArray.from_arrays(list(runs.T[1:]), fields=list(_RUN_TYPE)),
        )
        collapsed = pc.binary_join(words, pa.scalar(b" ", terms.type)).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [np.diff(offsets), runs_per_text, collapsed], _DETECTION_TYPE.names
        )

    def detect(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for every row.

        ``runs`` holds ``start``, ``length`` and ``period`` structs, sorted by start and then by
        period. The collapsed text drops everything after the first period of each run and joins
        the remaining words with single spaces. A text that is null or has no words has no runs and
        collapses to an empty string. Texts are never truncated, and memory use is proportional to
        the word count. Duplicate rows and rows with a null id are processed like any other, extra
        columns are ignored, and empty input gives an empty result.
        """
        detection = map_texts(docs[text_col], lambda: self.analyse, _DETECTION_TYPE)
        return docs.select(
            docs[id_col].alias("doc_id"), detection.alias("found")
        ).select(
            "doc_id",
            "found.n_words",
            "found.runs",
            col("found.collapsed").cast("string").alias("collapsed"),
        )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio (the first on ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def build_run_report(detections: DataFrame) -> DataFrame:
    """Summarize each row from ``detect``: the run count, the most repeated run and its repeat
    count in thousandths, and SHA-256 digests of all runs and of the collapsed text."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", *[run[name] for name in _RUN_TYPE.names])

    best = col("best")
    return detections.withColumn("best", get_most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        call_function("div", 1000 * best["length"], best["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
