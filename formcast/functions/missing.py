"""Missing value handling. Null and NaN both count as missing; an empty string does not."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, nanvl, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_FLOAT_TYPES = (FloatType, DoubleType)


def is_missing(field: StructField) -> Column:
    column = col(field.name)
    return (
        column.isNull() | isnan(column)
        if isinstance(field.dataType, _FLOAT_TYPES)
        else column.isNull()
    )


def count_missing_cells(schema: StructType) -> Column:
    """Count the missing values in each row."""
    return sum((is_missing(field).cast("int") for field in schema), lit(0))


def nan_to_null(name: str) -> Column:
    """Cast the column to double and replace NaN with null so that aggregates skip it."""
    return nanvl(col(name).cast("double"), lit(None))


def number_or_zero(name: str) -> Column:
    """Cast the column to double and fill missing values with 0, as the models expect."""
    return coalesce(nan_to_null(name), lit(0.0))


def supports_zero_fill(field: StructField) -> bool:
    """Return whether the field's type can be zero-filled. Dates, for example, cannot."""
    return isinstance(field.dataType, (NumericType, StringType))


def fill_with_zero(field: StructField) -> Column:
    """Fill missing numbers with 0 and missing strings with "0", preserving the column type."""
    column = col(field.name)
    if not supports_zero_fill(field):
        return column
    zero = lit(0).cast(field.dataType.simpleString())
    return when(is_missing(field), zero).otherwise(column).alias(field.name)


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
