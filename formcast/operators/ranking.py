"""Top-N selection and row numbering by an explicit sort order."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, get, lit, when

from formcast.functions.missing import is_missing
from formcast.operators.slicing import SLICE_COLUMN, Descending, Slicing
from formcast.schemas import require_columns


class SortKey(NamedTuple):
    column: str
    descending: bool = False

    @classmethod
    def parse(cls, text: str) -> "SortKey":
        """Parse a column name with an optional ``:asc`` or ``:desc`` suffix."""
        return cls(
            text.removesuffix(":asc").removesuffix(":desc"), text.endswith(":desc")
        )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends ``n`` rows per task.
    """
    # Keys are listed from coarse to fine, and sorting is faster with the finest first.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``precedence_cols`` values."""
    return top_n_per_key(
        df, keys, [desc(name) for name in precedence_cols], 1, "_rank"
    ).drop("_rank")


def nulls_last(value: Column) -> list[Column]:
    """Return sort expressions for ``with_global_row_number`` that order nulls last."""
    return [value.isNull(), value]


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | Descending],
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in ``order_by`` order.

    Slices of the sort order are numbered in parallel and then offset by the row counts of the
    preceding slices. Tied rows share a slice, so end ``order_by`` with a tie-breaker that
    distinguishes duplicates, such as their position in the file.
    """
    slicing = Slicing.of(df, order_by, slices)
    sliced_df = slicing.assign(df)
    slice_sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    slice_offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(slicing.n_cuts)), initial=0
    )
    offset = get(
        from_json(lit(json.dumps(list(slice_offsets))), "array<bigint>"),
        col(SLICE_COLUMN),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*slicing.sort_order)
    )
    return sliced_df.select((offset + local_row_number).alias(output_col), *df.columns)


def with_sort_position(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    output_col: str = "row_no",
    slices: int | None = None,
) -> DataFrame:
    """Number the rows by sort keys of any type and direction, with missing values always last.

    Strings sort by code point. The remaining columns break ties, so the numbers do not depend on
    partitioning and a hot key is still split across slices. The input is scanned several times.
    """
    require_columns(df, [column for column, _ in sort_keys], "the sort order")
    tie_breakers = [
        SortKey(column) for column in df.columns if column not in dict(sort_keys)
    ]
    sort_exprs = []
    for column, descending in [*sort_keys, *tie_breakers]:
        value = when(~is_missing(df.schema[column]), col(column))
        sort_exprs += [Descending(value)] if descending else nulls_last(value)
    return with_global_row_number(df, sort_exprs, output_col, slices)
