"""Apply per-document verdicts through broadcast joins to avoid shuffling document text."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from formcast.operators.reuse import checkpoint_rows, materialize_to_parquet
from formcast.operators.skew import (
    BROADCAST_THRESHOLD_BYTES,
    estimate_broadcast_size,
    rebalance,
)
from formcast.session import run_concurrently
from formcast.sources.storage import make_folder, new_scratch_path

# Session config keys: the maximum size of a verdict broadcast, and how many may be in use at once.
BROADCAST_BYTES_KEY = "spark.formcast.verdicts.broadcastBytes"
CONCURRENT_JOBS_KEY = "spark.formcast.verdicts.concurrentJobs"
_DEFAULT_CONCURRENT_JOBS = 4


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64(text).alias("text_hash")


def document_join_condition(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> Column:
    """Build the condition that joins documents to ``keys_df`` on ``doc_id`` and ``text_hash``."""
    same_text = text_hash(docs[text_col]) == keys_df["text_hash"]
    return docs[id_col].eqNullSafe(keys_df["doc_id"]) & same_text


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def _ensure_file_backed(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return the documents and their file path column, materializing them if not file-backed."""
    try:
        return docs, docs.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return _ensure_file_backed(materialize_to_parquet(docs, "documents"))


def apply_verdicts(
    docs: DataFrame,
    verdicts: DataFrame,
    apply_fn: Callable[[DataFrame, DataFrame], DataFrame],
    id_col: str = "doc_id",
) -> DataFrame:
    """Return ``apply_fn(docs, verdicts)``, which must match verdicts to documents by ``doc_id``.

    The documents' files are hashed into enough buckets for each bucket's verdicts to fit in one
    broadcast. Usually there is a single bucket. Otherwise each runs as a job that reads only its
    own files and writes its result to shared storage. A bucket falls back to a sort-merge join
    only if it still exceeds the limit, for example when a single file has too many verdicts.
    """
    spark, verdicts = docs.sparkSession, checkpoint_rows(verdicts)
    limit = _get_int_conf(spark, BROADCAST_BYTES_KEY, BROADCAST_THRESHOLD_BYTES)
    size = estimate_broadcast_size(verdicts)
    if size <= limit:
        return apply_fn(docs, broadcast(verdicts))

    # Hashing spreads files unevenly, so target a quarter of the limit per bucket.
    num_buckets = 4 * size // limit
    scratch_dir = new_scratch_path(spark, "verdicts")
    docs, file_path = _ensure_file_backed(docs)
    bucket = pmod(xxhash64(file_path), lit(num_buckets))
    doc_buckets = docs.select(
        docs[id_col].alias("_id"), bucket.alias("_lot")
    ).distinct()
    bucketed_df = verdicts.join(doc_buckets, col("doc_id").eqNullSafe(col("_id"))).drop(
        "_id"
    )
    rebalance(bucketed_df, "_lot").write.partitionBy("_lot").parquet(
        f"{scratch_dir}/dealt"
    )

    def process_bucket(bucket_id: int) -> None:
        make_folder(spark, path := f"{scratch_dir}/dealt/_lot={bucket_id}")
        bucket_verdicts = spark.read.schema(verdicts.schema).parquet(path)
        hinted_df = bucket_verdicts.hint(
            "broadcast"
            if estimate_broadcast_size(bucket_verdicts) <= limit
            else "merge"
        )
        apply_fn(docs.filter(bucket == bucket_id), hinted_df).write.parquet(
            f"{scratch_dir}/settled/{bucket_id}"
        )

    nonempty_buckets = docs.select(bucket).distinct().collect()
    jobs = [partial(process_bucket, bucket_id) for (bucket_id,) in nonempty_buckets]
    run_concurrently(
        spark, jobs, _get_int_conf(spark, CONCURRENT_JOBS_KEY, _DEFAULT_CONCURRENT_JOBS)
    )
    make_folder(spark, f"{scratch_dir}/settled")
    reader = spark.read.schema(apply_fn(docs, verdicts).schema)
    return reader.parquet(f"{scratch_dir}/settled", recursiveFileLookup=True)
