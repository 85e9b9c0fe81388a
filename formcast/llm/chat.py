"""Format conversations as training text with a loss mask, and audit the result.

A conversation is formatted in *parts* made of complete turns; concatenating them in order gives its
full text. Nearly all conversations have one part. A very large one is partitioned across tasks by
turn number and is never fully loaded into memory.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from formcast.llm.chat_template import ChatTemplate, Turn
from formcast.llm.texts import BATCH_BYTES, slices_by_bytes

SECTION_TURNS = 256
PART_CHARS = 2**20

_ROW_OVERHEAD_CHARS = 32
_AUDIT_BATCH_SIZE = 4096
_PART_FIELDS = {
    "section": pa.int64(),
    "part": pa.int32(),
    "text": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "whole": pa.bool_(),
}
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


def _schema_with_conv_id(df: DataFrame, fields: dict[str, pa.DataType]) -> pa.Schema:
    return pa.schema(
        {"conv_id": to_arrow_type(df.schema["conv_id"].dataType), **fields}
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _batch_by_chars(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing each batch once its text size reaches ``target_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["text"]) + _ROW_OVERHEAD_CHARS
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render conversations with a chat template, returning one row per part.

    ``turns_df`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.
    The result has ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` and ``whole``.
    ``loss_spans`` are end-exclusive code point offsets of the trained roles' text. Parts are
    ordered by ``section``, nulls last, and then by ``part``. ``whole`` marks the common case: a
    conversation's only part, in section 0, which can be consumed without a shuffle.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and a turn's text is never
    split. Rows with a null ``conv_id`` form one conversation. Empty input gives an empty result.
    """
    schema = _schema_with_conv_id(turns_df, _PART_FIELDS)

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first_row = next(section_rows)
            is_only_section = section == 0 and first_row["is_turn"]
            turn_rows = filter(itemgetter("is_turn"), chain([first_row], section_rows))
            chunk_pairs = pairwise(
                chain(_batch_by_chars(turn_rows, part_chars), [None])
            )
            for part_index, (chunk, next_chunk) in enumerate(chunk_pairs):
                text, parsed_turns, spans = template.render(
                    [Turn(r["role"], r["text"]) for r in chunk]
                )
                loss_spans = [
                    span
                    for turn, span in zip(parsed_turns, spans)
                    if turn.role in trained_roles
                ]
                is_whole = is_only_section and part_index == 0 and next_chunk is None
                yield dict(
                    zip(
                        schema.names,
                        (conv_id, section, part_index, text, loss_spans, is_whole),
                    )
                )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_chars(render_parts(_rows(batches)), BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sanitized_columns = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    section = floor(col("turn") / section_turns).alias("section")
    # Add a sentinel row to section 0 of each conversation that has turns in other sections.
    other_sections_df = turns_df.where(
        isnull("turn") | ~col("turn").between(0, section_turns - 1)
    )
    sentinel_columns = {"section": lit(0), "is_turn": lit(False), "text": lit("")}
    sentinels_df = (
        other_sections_df.select("conv_id").distinct().withColumns(sentinel_columns)
    )
    return (
        turns_df.select(
            "conv_id", section, lit(True).alias("is_turn"), "turn", *sanitized_columns
        )
        .unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "is_turn", "turn", "role", "text")
        .mapInArrow(render_partition, from_arrow_schema(schema))
    )


def _audit_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    n_turns = loss_chars = formatted_chars = 0
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in template.parse(part["text"]).turns:
            n_turns += 1
            turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of each conversation's formatted text and loss mask.

    ``turns_sha256`` covers each parsed role and text, both followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.

    A ``whole`` conversation is audited map-side, so its text is not shuffled. Partial digests
    cannot be merged, so the parts of any other conversation stream through one task in constant
    memory.
    """
    schema = _schema_with_conv_id(formatted_df, _AUDIT_FIELDS)
    intermediate_schema = _schema_with_conv_id(
        formatted_df, _PART_FIELDS | {"audit": pa.struct(_AUDIT_FIELDS)}
    )

    def audit_single_part(part: dict) -> dict:
        return {
            "conv_id": part["conv_id"],
            "text": "",
            "audit": _audit_conversation([part], template),
        }

    def audit_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            audit_single_part(part) if part["whole"] else part
            for part in _rows(batches)
        )
        for chunk in _batch_by_chars(parts, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, intermediate_schema)

    def get_or_compute_audit(parts: Iterator[dict]) -> Iterable:
        first_part = next(parts)
        if first_part["audit"]:
            return first_part["audit"].values()
        return _audit_conversation(chain([first_part], parts), template)

    def audit_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        audits = (
            (conv_id, *get_or_compute_audit(parts)) for conv_id, parts in conversations
        )
        for chunk in batched(audits, _AUDIT_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), schema)

    return (
        formatted_df.select("conv_id", *_PART_FIELDS)
        .mapInArrow(audit_map_side, from_arrow_schema(intermediate_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .mapInArrow(audit_reduce_side, from_arrow_schema(schema))
    )
