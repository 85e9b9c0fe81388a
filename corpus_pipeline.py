"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last is a filter that preserves all input columns. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from formcast.llm.decontamination import decontaminate
from formcast.llm.queries import (
    fit_language_model,
    build_packing_layout,
    fit_quality_model,
    read_documents,
    read_table,
)
from formcast.llm.simhash import SimHash
from formcast.llm.texts import limit_arrow_batches
from formcast.operators.reuse import materialize_to_parquet
from formcast.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a corpus language.

    The language model is trained on the ``lang`` column of ``docs`` but predicts from text only.
    """
    limit_arrow_batches(spark)
    return fit_language_model(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a quality score below 0.7.

    Null texts are scored as empty strings. If there are no labels, all rows are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null texts and texts with no words are duplicates of each other. Long texts are not truncated.
    """
    limit_arrow_batches(spark)
    return SimHash().deduplicate(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated texts, where at least 5% of the words overlap with benchmark items.

    Null texts and texts with no words are kept. Long texts are indexed and counted in full.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens.

    A null or empty text yields one chunk containing only the end-of-text token. Long texts are
    split into as many chunks as needed.
    """
    limit_arrow_batches(spark)
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the places of the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
