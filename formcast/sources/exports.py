"""Parse and validate box-score CSV exports. Each table row holds one file with its own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    split_part,
    transform,
    when,
)
from pyspark.sql.types import DateType, LongType

from formcast.functions import csv_text
from formcast.functions.dates import parse_date
from formcast.functions.once import evaluate_once
from formcast.schemas import (
    BOX_EXPORTS,
    BOX_SCORES,
    CSV_HEADERS,
    INDEX_HEADER,
    build_schema,
)
from formcast.sources.tables import read_parquet, read_whole_files

REQUIRED_HEADERS = tuple(header for header in CSV_HEADERS if header != "Home/Away")
EXPORT_ROW_SCHEMA = build_schema(
    **{name: BOX_SCORES[name].dataType for name in CSV_HEADERS.values()}
    | {"game_date": DateType()}
)

_HEADER_BY_COLUMN = {"row_index": INDEX_HEADER} | {
    name: header for header, name in CSV_HEADERS.items()
}
_TYPE_BY_COLUMN = {"row_index": LongType()} | {
    field.name: field.dataType for field in EXPORT_ROW_SCHEMA
}
_NON_FEATURE_HEADERS = ("PTS", INDEX_HEADER)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the exports table, or raw CSV files if the path or glob ends in ``.csv``.

    A raw file's ``dataset`` is the name of its parent directory.
    """
    if not path.endswith(".csv"):
        return read_parquet(spark, path, BOX_EXPORTS)
    return read_whole_files(spark, path).select(
        col("file_id").alias("export_id"),
        split_part("path", lit("/"), lit(-2)).alias("dataset"),
        col("modified_at").alias("exported_at"),
        col("text").alias("csv_text"),
    )


def _split_files(exports_df: DataFrame, multiline: bool = False) -> DataFrame:
    """Add each file's ``header`` cells and its data ``lines``.

    If ``multiline`` is set, quoted cells may contain line breaks.
    """
    all_lines = col("_lines")
    split_fn = csv_text.text_records if multiline else csv_text.text_lines
    header_names = transform(
        csv_text.split_cells(get(all_lines, 0)),
        lambda cell: coalesce(nullif(cell, lit("")), lit(INDEX_HEADER)),
    )
    return exports_df.withColumn(
        "_lines", evaluate_once(split_fn(col("csv_text")))
    ).select(
        *exports_df.columns,
        evaluate_once(coalesce(header_names, array())).alias("header"),
        F.slice(all_lines, 2, size(all_lines)).alias("lines"),
    )


def _has_cell_count(cells: Column, expected_count: Column) -> Column:
    return array_size(cells).eqNullSafe(expected_count)


def _split_lines(
    files_df: DataFrame,
    keep_cols: Sequence[Column | str],
    header_by_column: Mapping[str, str] = _HEADER_BY_COLUMN,
) -> DataFrame:
    """Explode files to one row per data line. A file with no data gets one row with a null ``line``."""
    header_positions = [
        (array_position("header", header) - 1).cast("int").alias(f"_at_{name}")
        for name, header in header_by_column.items()
    ]
    return (
        files_df.select(
            *keep_cols, *header_positions, size("header").alias("_width"), "lines"
        )
        .select("*", posexplode_outer("lines").alias("_line_index", "line"))
        .drop("lines")
        .withColumn("line_no", col("_line_index") + 1)
        .withColumn("cells", evaluate_once(csv_text.split_cells(col("line"))))
        .withColumn("unbroken", _has_cell_count(col("cells"), col("_width")))
    )


def _get_cell(name: str) -> Column:
    return get("cells", col(f"_at_{name}"))


def parse_typed_rows(
    exports_df: DataFrame, keep_cols: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Parse the well-formed lines of all files into ``row_index`` and the ``EXPORT_ROW_SCHEMA`` columns."""
    return (
        _split_lines(_split_files(exports_df), keep_cols)
        .filter("unbroken")
        .select(*keep_cols, *[_get_cell(name).alias(name) for name in _TYPE_BY_COLUMN])
        .withColumns(
            {
                name: csv_text.typed_cell(col(name), dtype)
                for name, dtype in _TYPE_BY_COLUMN.items()
            }
        )
    )


def parse_text_rows(
    exports_df: DataFrame,
    header_by_column: Mapping[str, str],
    tracked_headers: Sequence[str],
    multiline: bool = False,
) -> DataFrame:
    """Parse each data line into ``export_id``, ``line_no``, ``cells``, ``unbroken`` and string columns.

    ``header_by_column`` defines the string columns. On a well-formed line, one is null only if the
    file lacks its header. The ``noted`` column lists the ``tracked_headers`` that the file has, in
    the given order.
    """
    present_headers = array_intersect(
        lit(list(tracked_headers)).cast("array<string>"), "header"
    ).alias("noted")
    lines_df = _split_lines(
        _split_files(exports_df, multiline),
        ["export_id", present_headers],
        header_by_column,
    )
    text_cols = [_get_cell(name).alias(name) for name in header_by_column]
    non_null_df = lines_df.dropna(subset="line")
    return non_null_df.select(
        "export_id", "line_no", "noted", "cells", "unbroken", *text_cols
    )


def find_malformed_lines(exports_df: DataFrame, multiline: bool = False) -> DataFrame:
    """Return data lines with an unclosed quote or the wrong cell count. ``line_no`` is 1-based."""
    reason = (
        when(col("cells").isNull(), "open_quote")
        .otherwise("cell_count")
        .alias("reason")
    )
    return (
        _split_lines(_split_files(exports_df, multiline), ["export_id"])
        .filter(col("line").isNotNull() & ~col("unbroken"))
        .select("export_id", "line_no", "line", reason)
    )


def _missing_headers() -> Column:
    return array_join(array_except(lit(list(REQUIRED_HEADERS)), "header"), ",")


def with_validation_status(exports_df: DataFrame) -> DataFrame:
    """Add ``missing_columns`` and ``accepted``, which needs all required headers and a well-formed line."""
    has_valid_line = exists(
        "lines",
        lambda line: _has_cell_count(csv_text.split_cells(line), size("header")),
    )
    return _split_files(exports_df).select(
        *exports_df.columns,
        _missing_headers().alias("missing_columns"),
        ((_missing_headers() == "") & has_valid_line).alias("accepted"),
    )


def build_validation_report(exports_df: DataFrame) -> DataFrame:
    """Report each file's counts of lines, malformed lines and invalid dates, and whether it is accepted."""
    keep_cols = ["export_id", "dataset", _missing_headers().alias("missing_columns")]
    is_well_formed = col("unbroken")
    has_invalid_date = parse_date(_get_cell("game_date")).isNull()
    return (
        _split_lines(_split_files(exports_df), keep_cols)
        .groupBy("export_id", "dataset", "missing_columns")
        .agg(
            count("line").alias("n_lines"),
            count_if(is_well_formed).alias("n_unbroken"),
            count_if(is_well_formed & has_invalid_date).alias("n_bad_dates"),
        )
        .select(
            "export_id",
            "dataset",
            "n_lines",
            (col("n_lines") - col("n_unbroken")).alias("n_broken"),
            "n_bad_dates",
            "missing_columns",
            ((col("missing_columns") == "") & (col("n_unbroken") > 0)).alias(
                "accepted"
            ),
        )
    )


def infer_column_types(exports_df: DataFrame, multiline: bool = False) -> DataFrame:
    """Infer the type of each column in each file, and flag the columns usable as model features."""
    cell = col("cell")
    type_rank = (
        when(csv_text.is_integer(cell), 0)
        .when(csv_text.is_decimal(cell), 1)
        .when(csv_text.has_value(cell), 2)
    )
    inferred_type = lit(["bigint", "double", "string"])[
        coalesce(F.max("generality"), lit(1))
    ]
    return (
        _split_lines(_split_files(exports_df, multiline), ["export_id", "header"])
        .select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("cell", when(col("unbroken"), get("cells", col("place"))))
        .withColumn("generality", type_rank)
        .groupBy("export_id", (col("place") + 1).alias("column_no"), "column_name")
        .agg(
            count("generality").alias("n_values"),
            inferred_type.alias("inferred_type"),
            (
                (inferred_type != "string")
                & ~col("column_name").isin(*_NON_FEATURE_HEADERS)
            ).alias("is_input"),
        )
    )
