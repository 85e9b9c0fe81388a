"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Texts are split without a shuffle, and lines are counted as 128-bit hashes with their positions. A
large fraction of documents lose at least one line, so the positions to drop are never broadcast.
They are joined to the texts in one shuffle hash join, which avoids a sort. Everything runs in the JVM.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from formcast.functions.once import evaluate_once
from formcast.llm.verdicts import document_join_condition, text_hash
from formcast.operators.reuse import materialize_to_parquet
from formcast.operators.skew import MAX_HOT_KEYS, join_summaries

_HASH_COLUMNS = ["high", "low"]


def split_lines(text: Column) -> Column:
    """Split a text into lines. A null or empty text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def normalize_line(line: Column) -> Column:
    """Trim ASCII whitespace from both ends of the line and lowercase its ASCII letters."""
    stripped = btrim(line, lit(string.whitespace))
    # lower() is several times faster, but would also change non-ASCII letters.
    return when(octet_length(line) == length(line), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicate lines across documents.

    A line is a *duplicate* if its normalized form has at least ``min_chars`` code points and occurs
    in at least ``min_documents`` documents. With ``keep_first``, the document with the smallest id
    keeps all its occurrences of the line.

    Rows with the same id count as one document, so duplicating a row does not cause its lines to
    be dropped. Rows with a null id are excluded from the counts and left unchanged.
    """

    min_chars: int = 10
    min_documents: int = 2
    keep_first: bool = True
    hot_keys: int = MAX_HOT_KEYS

    def _hashed_lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        texts = docs.filter(docs[id_col].isNotNull()).select(
            docs[id_col].alias("doc_id"),
            text_hash(text_col),
            docs[text_col].alias("text"),
        )
        lines = texts.select(
            "*", posexplode(split_lines(col("text"))).alias("place", "line")
        )
        hash_cols = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
        return (
            lines.withColumn("key", evaluate_once(normalize_line(col("line"))))
            .filter(length("key") >= self.min_chars)
            .select("doc_id", "text_hash", "place", *hash_cols)
        )

    def dropped_places(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``places``, the 0-based positions of lines to drop."""
        lines = materialize_to_parquet(
            self._hashed_lines(docs, id_col, text_col), "lines"
        )
        duplicate_stats = (
            lines.groupBy(*_HASH_COLUMNS)
            .agg(
                count_distinct("doc_id").alias("n_documents"),
                count("*").alias("n_lines"),
                F.min("doc_id").alias("first_id"),
            )
            .filter(col("n_documents") >= self.min_documents)
        )
        lines_to_drop = join_summaries(
            lines, duplicate_stats, _HASH_COLUMNS, "n_lines", self.hot_keys
        )
        if self.keep_first:
            lines_to_drop = lines_to_drop.filter(col("doc_id") != col("first_id"))
        return lines_to_drop.groupBy("doc_id", "text_hash").agg(
            collect_set("place").alias("places")
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove duplicate lines from every row and add ``n_lines`` and ``n_dropped``.

        The remaining lines keep their order and original text. A text with no dropped lines is
        unchanged, even if null, and one with all lines dropped becomes an empty string. Cost is
        linear in text length, regardless of line count. Extra columns are preserved, but existing
        ``n_lines`` and ``n_dropped`` columns are overwritten. Empty input gives an empty result.
        """
        dropped = self.dropped_places(docs, id_col, text_col).hint("shuffle_hash")
        joined = docs.join(
            dropped, document_join_condition(docs, dropped, id_col, text_col), "left"
        )
        rows = joined.select(struct(docs["*"]).alias("row"), dropped["places"])
        text = col("row")[text_col]
        lines = col("lines")
        drop_positions = col("places")
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        deduped_text = array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )
        updated_columns = {
            text_col: when(drop_positions.isNull(), text).otherwise(deduped_text),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
        }
        columns = {name: col("row")[name] for name in docs.columns} | updated_columns
        with_lines = rows.withColumn("lines", evaluate_once(split_lines(text)))
        return with_lines.select(
            *[value.alias(name) for name, value in columns.items()]
        )
