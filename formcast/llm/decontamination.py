"""Detect and remove documents that overlap with benchmark items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from formcast.llm.phrase_index import DOCUMENT_KEY, PhraseIndex
from formcast.llm.verdicts import apply_verdicts, document_join_condition
from formcast.sources.storage import new_scratch_path

WINDOW_WORDS = 13
MIN_PERCENT = 5


def detect_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Flag indexed documents by their n-gram overlap with benchmark items.

    ``benchmark_df`` has the columns ``item_id`` and ``text``; others are ignored. The result has
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it falls within any n-gram match, and the document is contaminated if
    at least ``min_percent`` of its words are hits. A match may contain up to ``slop`` inserted words.

    Returns one row per indexed row, including duplicates. Null documents and those with no words
    are clean, as are all documents if the benchmark is empty. Duplicate items count once. An item
    with a null id produces hits but is not listed in ``item_ids``.
    """
    spans_df = index.locate(benchmark_df.select("item_id", "text"), slop, window)
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits_df = (
        spans_df.withColumn("fresh", new_hit_count)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("fresh").alias("n_hit"), collect_set("phrase_id").alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits_df, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **match_options: int
) -> DataFrame:
    """Drop rows that ``detect_contamination`` flags under ``match_options``, keeping all columns.

    A clean row is kept even if it is a duplicate or shares its id with a contaminated row.
    """

    def drop_contaminated(
        subset_df: DataFrame, contaminated_df: DataFrame
    ) -> DataFrame:
        return subset_df.join(
            contaminated_df,
            document_join_condition(subset_df, contaminated_df, id_col, text_col),
            "left_anti",
        )

    index_path = new_scratch_path(docs_df.sparkSession, "phrase-index")
    report_df = detect_contamination(
        PhraseIndex.build(docs_df, index_path, id_col, text_col),
        benchmark_df,
        **match_options
    )
    contaminated_df = (
        report_df.filter("contaminated").select("doc_id", "text_hash").distinct()
    )
    return apply_verdicts(docs_df, contaminated_df, drop_contaminated, id_col)
