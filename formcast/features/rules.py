"""Clean raw CSV exports using configurable rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructField

from formcast.functions.csv_text import typed_cell
from formcast.functions.dates import ISO_FORMAT, try_parse_date
from formcast.functions.missing import total
from formcast.functions.once import evaluate_once
from formcast.schemas import BOX_SCORES, CSV_HEADERS, INDEX_HEADER
from formcast.sources.exports import parse_text_rows

_HEADER_BY_COLUMN = {name: header for header, name in CSV_HEADERS.items()} | {
    "mp": "MP"
}
_REJECT_REASONS = ("broken", "bad_date", "too_old")


@dataclass(frozen=True)
class Rules:
    """Cleaning options: earliest year to keep, accepted Spark date patterns and headers to drop."""

    year: int
    date_formats: Sequence[str] = (ISO_FORMAT,)
    junk: Sequence[str] = (INDEX_HEADER,)


def get_reject_reason(year: int) -> Column:
    """Return a row's reject reason from ``unbroken`` and parsed ``game_date``; null if valid."""
    conditions = (~col("unbroken"), isnull("game_date"), F.year("game_date") < year)
    return coalesce(*map(when, conditions, _REJECT_REASONS))


def build_row_count_aggs() -> list[Column]:
    """Build aggregates that reconcile row counts, over distinct rows with ``flaw`` and ``count``."""
    row_count = col("count")
    reject_reason = col("flaw")
    return [
        total(row_count).alias("rows_read"),
        *[
            total(when(reject_reason == name, row_count)).alias(f"rows_{name}")
            for name in _REJECT_REASONS
        ],
        total(when(reject_reason.isNull(), row_count - 1)).alias("rows_deduplicated"),
        count_if(reject_reason.isNull()).alias("rows_out"),
    ]


def clean_files(
    exports_df: DataFrame, rules: Rules, observation: Observation
) -> DataFrame:
    """Filter each file to the season, deduplicate, drop excluded columns and fill missing values.

    Rows are duplicates if all their cells, including excluded ones, are equal as text. Missing
    values become 0 or "0", but a column absent from a file stays null. ``columns_removed`` lists
    the columns dropped from the file. ``observation`` is populated by the action that consumes the
    result. Rejected rows are shuffled only as counts.
    """
    retained_columns = {
        name: header
        for name, header in _HEADER_BY_COLUMN.items()
        if header not in rules.junk
    }
    fields = [BOX_SCORES[name] for name in retained_columns if name != "game_date"]
    raw_df = parse_text_rows(
        exports_df,
        retained_columns | {"game_date": _HEADER_BY_COLUMN["game_date"]},
        rules.junk,
    )
    game_date = try_parse_date(col("game_date"), rules.date_formats)
    parsed_df = raw_df.withColumn("game_date", evaluate_once(game_date))
    reject_reason = get_reject_reason(rules.year)
    dedup_columns = ["cells", "game_date", *(field.name for field in fields)]
    counts_df = parsed_df.groupBy(
        "export_id",
        "noted",
        reject_reason.alias("flaw"),
        *[
            when(reject_reason.isNull(), col(name)).alias(name)
            for name in dedup_columns
        ],
    ).count()
    return (
        counts_df.observe(observation, *_build_audit_aggs(fields, rules))
        .filter(isnull("flaw"))
        .withColumns({field.name: _fill_missing_cell(field) for field in fields})
        .select(
            "export_id",
            *retained_columns,
            array_join("noted", ",").alias("columns_removed"),
        )
    )


def _is_missing_cell(field: StructField) -> Column:
    return isnotnull(field.name) & typed_cell(col(field.name), field.dataType).isNull()


def _fill_missing_cell(field: StructField) -> Column:
    zero = when(isnotnull(field.name), lit(0).cast(field.dataType))
    return coalesce(typed_cell(col(field.name), field.dataType), zero)


def _build_audit_aggs(fields: Sequence[StructField], rules: Rules) -> list[Column]:
    removed_columns = [
        F.max(when(array_contains("noted", name), name)) for name in rules.junk
    ]
    missing_count = sum(
        (_is_missing_cell(field).cast("int") for field in fields), lit(0)
    )
    return [
        *build_row_count_aggs(),
        concat_ws(",", *removed_columns).alias("columns_removed"),
        total(missing_count).alias("cells_filled"),
    ]
