"""Clean CSV exports that have no declared schema.

Columns vary between files, as do the types of same-named columns, so the output is in long format
with one row per cell. Headers need not be valid column names and are never renamed or merged.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from formcast.features.rules import get_reject_reason, build_row_count_aggs
from formcast.functions.csv_text import has_value
from formcast.functions.dates import parse_date
from formcast.functions.missing import total
from formcast.functions.once import evaluate_once
from formcast.operators.skew import salted_join
from formcast.schemas import INDEX_HEADER
from formcast.sources.exports import infer_column_types, parse_text_rows

# Matches an integer's redundant sign and leading zeros. Group 1 captures a significant minus sign.
_REDUNDANT_PREFIX_PATTERN = r"\A(?:[+-]?0*(?=0\z)|\+?0*(?=[1-9])|(-)0*(?=[1-9]))"


def _normalize_cell(cell: Column, column: Column) -> Column:
    """Return the cell's canonical string for its column type, or null if the value is missing."""
    inferred_type = column["inferred_type"]
    return (
        when(~has_value(cell), None)
        .when(
            inferred_type == "bigint",
            regexp_replace(cell, _REDUNDANT_PREFIX_PATTERN, "$1"),
        )
        .when(inferred_type == "double", (cell.cast("double") + 0.0).cast("string"))
        .otherwise(cell)
    )


def clean_cells(exports: DataFrame, year: int, audit: Observation) -> DataFrame:
    """Clean and deduplicate each file's records for the season, returning one row per cell.

    Quoted cells may contain line breaks. Column types are inferred per file from all well-formed
    records. Deduplication compares every column (numbers by value) and keeps the first record.
    The index column is dropped and missing values are filled with 0 or "0". ``audit`` is populated
    when an action runs on the result.
    """
    column_metadata = struct("column_no", "column_name", "inferred_type")
    schemas = infer_column_types(exports, multiline=True).groupBy("export_id")
    schemas = schemas.agg(sort_array(collect_list(column_metadata)).alias("columns"))
    records_df = parse_text_rows(
        exports, {"game_date": "Date"}, [INDEX_HEADER], multiline=True
    )
    parsed_df = records_df.withColumn(
        "game_date", evaluate_once(parse_date(col("game_date")))
    )
    reject_reason = get_reject_reason(year).alias("flaw")
    valid_cells = when(reject_reason.isNull(), col("cells")).alias("cells")
    validated_df = parsed_df.select(
        "export_id", "line_no", "noted", reject_reason, valid_cells
    )
    deduplicated_df = (
        salted_join(validated_df, schemas, ["export_id"], "left")
        .groupBy(
            "export_id",
            "noted",
            "columns",
            "flaw",
            zip_with("cells", "columns", _normalize_cell),
        )
        .agg(count("*"), F.min("line_no"))
        .toDF("export_id", "noted", "columns", "flaw", "values", "count", "record_no")
    )
    cell_structs = zip_with(
        "columns", "values", lambda column, value: column.withField("value", value)
    )
    data_cells = F.filter(
        cell_structs, lambda cell: cell["column_name"] != INDEX_HEADER
    )
    null_count = array_size(F.filter("kept", lambda cell: cell["value"].isNull()))
    removed_columns = coalesce(F.max(array_join("noted", ",")), lit(""))
    metrics = (
        *build_row_count_aggs(),
        removed_columns.alias("columns_removed"),
        total(null_count).alias("cells_filled"),
    )
    value = coalesce("value", lit("0"))
    is_text = col("inferred_type") == "string"
    return (
        deduplicated_df.withColumn("kept", data_cells)
        .observe(audit, *metrics)
        .select("export_id", "record_no", inline("kept"))
        .withColumn("number_value", when(~is_text, value.cast("double")))
        .withColumn("text_value", when(is_text, value))
        .drop("value")
    )
