"""Non-null 0/1 indicator columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


def flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def prefix_flag(col_name: str, prefix: str) -> Column:
    """Return 1 where the column starts with the prefix (case-sensitive)."""
    return flag(col(col_name).startswith(prefix))


def equals_flag(df: DataFrame, col_name: str, value: str) -> Column:
    """Return 1 where an optional column equals the value, or 0 for all rows if it is absent."""
    return flag(col(col_name) == value) if col_name in df.columns else lit(0)


def majority_flag(match_count_col: str, total_count_col: str) -> Column:
    """Return 1 where the match count is more than half of the total count. A tie gives 0."""
    return flag(col(match_count_col) * 2 > col(total_count_col))
