"""Built-in corpus reports. Each takes ``(spark, data_dir)`` and processes its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    translate,
    when,
)

from formcast.llm.decontamination import detect_contamination
from formcast.llm.examples import is_held_out
from formcast.llm.hard_negatives import HardNegativeMiner
from formcast.llm.language import LanguageModel
from formcast.llm.licenses import LicenseScanner
from formcast.llm.line_dedup import LineDeduplicator
from formcast.llm.packing import tokenize_and_chunk, pack_sequences
from formcast.llm.phrase_index import PhraseIndex
from formcast.llm.quality import MIN_SCORE, QualityModel
from formcast.llm.simhash import SimHash
from formcast.llm.texts import limit_arrow_batches, encode_utf8
from formcast.llm.token_counts import count_tokens
from formcast.llm.top_k import quantize, top_k
from formcast.llm.vocabularies import Vocabulary
from formcast.llm.warc import WarcArchive
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.skew import salted_join
from formcast.session import get_task_slots
from formcast.sources.storage import new_scratch_path
from formcast.sources.tables import table_path

CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100

# Base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few partitions to use every core."""
    docs = read_table(spark, data_dir, "documents")
    slots = get_task_slots(spark)
    return docs.repartition(slots) if docs.rdd.getNumPartitions() < slots else docs


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    vocabulary = Vocabulary.read(COUNTING_TOKENIZER)
    return count_tokens(read_documents(spark, data_dir), vocabulary, CONTEXT_TOKENS)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document, with their positions."""
    return LicenseScanner().scan(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs = read_documents(spark, data_dir)
    index = PhraseIndex.build(docs, new_scratch_path(spark, "phrase-index"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = SimHash().groups(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _held_out_flag() -> Column:
    return coalesce(is_held_out("doc_id"), lit(False)).alias("held_out")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, excluding the held-out labels."""
    return QualityModel.fit(docs, labels.filter(~is_held_out("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the labels and predict each document's quality probability."""
    model = fit_quality_model(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    docs = read_documents(spark, data_dir)
    scored = docs.select("doc_id", _held_out_flag(), model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _base32_sha1(payload_col: str) -> Column:
    def encode(digest: Column) -> Column:
        groups = [
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        ]
        digits = concat(*[lpad(group, 8, "0") for group in groups])
        return translate(digits, _RADIX_DIGITS, _BASE32_DIGITS)

    return transform(array(sha1(payload_col)), encode)[0]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and report each one's record type, size and digest.

    Each record is read back from its indexed frame and offset, and revisit records are resolved
    to their response's full payload, so every value comes from a round trip through the archive.
    """
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = checkpoint_rows(
        archive.read_at(archive.index()).select(
            coalesce("refers_to", "record_id").alias("response_id"),
            "page_id",
            "record_type",
            octet_length("payload").cast("long").alias("payload_bytes"),
            _base32_sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    pages = records.select("response_id", "page_id", "record_type")
    return salted_join(pages, responses.distinct(), ["response_id"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("holder")).alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other vectors by inner product for each id divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), vectors, NUM_NEIGHBOURS
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the held-out documents."""
    return LanguageModel.fit(docs.filter(~is_held_out("doc_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a calibrated probability and a rejection flag."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    predictions = read_documents(spark, data_dir).select(
        "doc_id", model.predict("text").alias("found")
    )
    lang = col("found.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", _held_out_flag(), lang, "found.score", "found.rejected"
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.read(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(docs, vocabulary, CONTEXT_TOKENS, END_OF_DOCUMENT_ID)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to every document chunk."""
    return build_packing_layout(read_documents(spark, data_dir))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine the top five positives, with ten hard negatives each, for each id divisible by 100."""
    return HardNegativeMiner().mine(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines already seen in earlier documents, and hash the retained text."""
    deduped = LineDeduplicator().deduplicate(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(encode_utf8("text"), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)
