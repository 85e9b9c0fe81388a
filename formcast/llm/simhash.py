"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Identical fingerprints are deduplicated before the
Hamming distance search, so any number of exact duplicates costs the same as a single document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from formcast.llm.components import connected_components
from formcast.llm.hamming import VARIANTS_PER_SHARD, find_near_duplicate_edges
from formcast.llm.texts import map_texts, chunk_at_whitespace
from formcast.llm.verdicts import apply_verdicts, document_join_condition, text_hash
from formcast.operators.reuse import checkpoint_rows
from formcast.operators.skew import salted_join


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in chunk_at_whitespace(text.lower()):
        words = words[max(len(words) - size + 1, 0) :] + chunk.split()
        has_full_shingle = has_full_shingle or len(words) >= size
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half of the shingle hashes."""
    counts, num_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > num_shingles), "little", signed=True)


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within a Hamming distance of ``max_distance``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64; a shorter text forms a single
    shingle. Null or blank text has fingerprint zero and is matched like any other. Very long
    texts are processed in full, one megabyte at a time.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    shard_variants: int = VARIANTS_PER_SHARD

    def fingerprint(self, text: Column | str) -> Column:
        shingle_words = self.shingle_words
        seed = self.seed

        def fingerprint_batch(texts: list[bytes]) -> list[int]:
            return [simhash(content, shingle_words, seed) for content in texts]

        return map_texts(text, lambda: fingerprint_batch, pa.int64())

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Assign each row to a group of near-duplicates.

        Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first``.
        ``component_id`` is the smallest id in the row's connected component, and ``is_first``
        flags the canonical document with that id. Null ids sort last, and different texts that
        share an id are separate documents, ordered by hash. Duplicate rows get identical results,
        extra columns are ignored, and empty input gives an empty result.
        """
        fingerprints = checkpoint_rows(
            docs.select(
                docs[id_col].alias("doc_id"),
                text_hash(text_col),
                self.fingerprint(text_col).alias("fingerprint"),
            )
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        nodes = checkpoint_rows(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_near_duplicate_edges(nodes, self.max_distance, self.shard_variants)
        components = connected_components(edges).toDF("fingerprint", "root")
        connected_nodes = checkpoint_rows(nodes.join(components, "fingerprint"))
        min_keys = connected_nodes.groupBy("root").agg(F.min("first").alias("leader"))
        node_keys = salted_join(connected_nodes, min_keys, ["root"]).select(
            "fingerprint", "leader"
        )
        canonical_keys = nodes.join(node_keys, "fingerprint", "left").select(
            "fingerprint", coalesce("leader", "first").alias("first")
        )
        return salted_join(fingerprints, canonical_keys, ["fingerprint"]).select(
            *fingerprints.columns,
            col("first.doc_id").alias("component_id"),
            sort_key.eqNullSafe(col("first")).alias("is_first"),
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep the canonical (first) document of each group, preserving all columns.

        If several rows share that document's id and text, only one is kept.
        """

        def filter_canonical(df: DataFrame, affected: DataFrame) -> DataFrame:
            joined = df.join(
                affected,
                document_join_condition(df, affected, id_col, text_col),
                "left",
            )
            flagged = joined.select(struct(df["*"]), affected["is_first"]).toDF(
                "row", "repeats"
            )
            return flagged.filter(~col("repeats").eqNullSafe(False))

        groups = self.groups(docs, id_col, text_col)
        row_counts = groups.groupBy("doc_id", "text_hash", "is_first").count()
        affected = row_counts.filter(~col("is_first") | (col("count") > 1)).drop(
            "count"
        )
        canonical = apply_verdicts(docs, affected, filter_canonical, id_col)
        deduped = (
            canonical.filter("repeats")
            .select("row.*")
            .dropDuplicates([id_col, text_col])
        )
        return canonical.filter(isnull("repeats")).select("row.*").union(deduped)
