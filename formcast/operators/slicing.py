"""Range-partition a sort order into similarly sized slices, so no task processes all of it.

A row's slice depends only on its own values and on precomputed cut points. Unlike a Spark
range partition ID, it is therefore the same in every branch of a plan and across task
retries, without materializing the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_set,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from formcast.functions.once import evaluate_once
from formcast.session import ROWS_PER_TASK, get_shuffle_partitions, get_task_slots

SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_MAX_BROADCAST_SLICES = 32_768
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Descending:
    """A descending sort expression, with nulls last."""

    value: Column


def _sort_key(order_by: Sequence[Column]) -> Column:
    return struct(*[expr.alias(f"part_{i}") for i, expr in enumerate(order_by)])


def _in_order(left: Column, right: Column, descending_flags: Sequence[bool]) -> Column:
    """Return whether the sort key ``left`` sorts at or before ``right``.

    Swapping a field between the two keys reverses its sort direction, regardless of its type.
    """
    if not any(descending_flags):
        return left <= right
    pairs = [
        (right, left) if is_desc else (left, right) for is_desc in descending_flags
    ]
    left_fields, right_fields = (
        [key[f"part_{i}"] for i, key in enumerate(side)] for side in zip(*pairs)
    )
    return _sort_key(left_fields) <= _sort_key(right_fields)


@dataclass(frozen=True)
class Slicing:
    """Sorted cut points that range-partition a sort order. Slice n starts at cut n.

    A plain column sorts ascending with nulls first; ``Descending`` reverses both.
    """

    order: Sequence[Column]
    falling: Sequence[bool]
    cuts: Column
    n_cuts: int
    n_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        sort_exprs: Sequence[Column | Descending],
        slices: int | None = None,
    ) -> "Slicing":
        """Compute cut points from a sample whose size depends only on the number of slices.

        ``slices`` defaults to four per shuffle partition or four per ``ROWS_PER_TASK`` rows,
        whichever is greater. The sample affects only how balanced the slices are, never the
        results.
        """
        n_rows = df.count()
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
        )
        slices = slices or _SLICES_PER_PARTITION * num_partitions
        descending_flags = [isinstance(expr, Descending) for expr in sort_exprs]
        order_by = [
            expr.value if is_desc else expr
            for expr, is_desc in zip(sort_exprs, descending_flags)
        ]

        def compare(left: Column, right: Column) -> Column:
            return (
                when(left == right, 0)
                .when(_in_order(left, right, descending_flags), -1)
                .otherwise(1)
            )

        keys_df = df.select(_sort_key(order_by).alias("key"))
        fraction = min(1.0, slices * _SAMPLES_PER_SLICE / max(n_rows, 1))
        sorted_keys = array_sort(collect_set("key"), compare)
        sample_df = keys_df.sample(fraction, seed=0).agg(sorted_keys.alias("keys"))
        stride = ceil(size("keys") / slices)
        cuts = F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0))
        cuts_json, n_cuts = sample_df.select(
            to_json(cuts, _MICROSECOND_FORMAT_OPTIONS), size(cuts)
        ).first()
        cuts_literal = from_json(
            lit(cuts_json),
            ArrayType(keys_df.schema[0].dataType),
            _MICROSECOND_FORMAT_OPTIONS,
        )
        return cls(order_by, descending_flags, cuts_literal, n_cuts, n_rows)

    @property
    def sort_order(self) -> list[Column]:
        return [
            expr.desc() if is_desc else expr
            for expr, is_desc in zip(self.order, self.falling)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: the number of cuts at or before the row, found by binary search."""
        # Without the generator, Spark would re-parse the cuts for each row of a local table.
        df = df.withColumn("_key", evaluate_once(_sort_key(self.order))).withColumn(
            SLICE_COLUMN, lit(0)
        )
        for bit in reversed(range(self.n_cuts.bit_length())):
            probe = col(SLICE_COLUMN) + (1 << bit)
            is_at_or_after_cut = _in_order(
                try_element_at(self.cuts, probe), col("_key"), self.falling
            )
            next_slice_id = when((probe <= self.n_cuts) & is_at_or_after_cut, probe)
            df = df.withColumn(SLICE_COLUMN, next_slice_id.otherwise(col(SLICE_COLUMN)))
        return df.drop("_key").withColumn(
            SLICE_COLUMN, evaluate_once(col(SLICE_COLUMN))
        )

    def spread(self, sliced_df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by keys and slice to about ``ROWS_PER_TASK`` rows per task, unless small.

        Adaptive query execution sizes a task by its compressed input, while each window's sort
        holds a wider copy of those rows.
        """
        num_tasks = math.ceil(self.n_rows / ROWS_PER_TASK)
        if num_tasks <= get_task_slots(sliced_df.sparkSession):
            return sliced_df
        return sliced_df.repartition(num_tasks, *keys, SLICE_COLUMN)

    def touches_cut(self) -> Column:
        """Return whether an assigned row's leading sort value matches either bound of its slice.

        Only such values can span slices, and each slice has at most two of them.
        """
        start, end = (
            get(self.cuts, col(SLICE_COLUMN) + offset)["part_0"] for offset in (-1, 0)
        )
        return self.order[0].eqNullSafe(start) | self.order[0].eqNullSafe(end)

    def side(self, carries_df: DataFrame) -> DataFrame:
        """Mark the carry rows of boundary values for broadcast, unless there are too many slices."""
        return (
            broadcast(carries_df) if self.n_cuts < _MAX_BROADCAST_SLICES else carries_df
        )
