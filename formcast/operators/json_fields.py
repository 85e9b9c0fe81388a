"""Canonicalization and field discovery for schemaless JSON records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    parse_json,
    regexp_replace,
    to_json,
    when,
)

from formcast.operators.reuse import checkpoint_rows

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Matches a null field with its comma, or a trailing ".0". Strings are captured to leave them intact.
_CANONICALIZE_PATTERN = rf",{_STRING_PATTERN}:null|{_STRING_PATTERN}:null,?|\.0(?=[,\]}}])|({_STRING_PATTERN})"
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
}


def canonical_json(record: Column) -> Column:
    """Serialize a variant to canonical JSON, so that equal records produce the same string.

    A variant already has sorted fields, decoded escapes and no whitespace. Null fields are dropped
    at every nesting level, so they compare equal to missing fields.
    """
    return regexp_replace(to_json(record), _CANONICALIZE_PATTERN, "$1")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a non-null variant."""
    first_char = left(to_json(value), lit(1))
    type_cases = [
        when(first_char == char, name) for char, name in _TYPE_BY_FIRST_CHAR.items()
    ]
    return coalesce(*type_cases, lit("number"))


def explode_field_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Explode the canonical JSON in ``json_col`` into distinct rows per ``path`` and ``json_type``.

    Paths are dot-separated field names. Nested objects are traversed to any depth, with one job
    per level. Arrays are not traversed.
    """
    spark = df.sparkSession
    other_cols = df.drop(json_col).columns
    level_dfs = []
    objects_df = df.select(*other_cols, lit(None).cast("string"), parse_json(json_col))
    while not level_dfs or not objects_df.isEmpty():
        fields_df = objects_df.toDF(*other_cols, "_path", "_object").lateralJoin(
            spark.tvf.variant_explode(col("_object").outer()).toDF(
                "_place", "_name", "_value"
            )
        )
        path = concat_ws(".", "_path", "_name")
        field_type = json_type(col("_value"))
        level_df = fields_df.select(
            *other_cols, path.alias("path"), "_value", field_type.alias("json_type")
        )
        level_dfs.append(checkpoint_rows(level_df))
        objects_df = (
            level_dfs[-1].filter(col("json_type") == "object").drop("json_type")
        )
    return reduce(
        DataFrame.union, [level_df.drop("_value") for level_df in level_dfs]
    ).distinct()
