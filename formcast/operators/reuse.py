"""Caching, checkpointing and shuffle reuse for intermediate results, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from formcast.sources.storage import new_scratch_path, get_shared_root


def share_shuffle(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that several branches of a plan can reuse one shuffle.

    Spark reuses a shuffle only when the plans below it are identical, and per-branch predicate
    pushdown and column pruning make them differ. Neither is pushed past this generator, which
    leaves the rows unchanged.
    """
    return rows.select(inline(array(struct(*rows.columns))))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared directory, for results that outlive a call."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch Parquet directory and read them back.

    Prefer this to ``checkpoint_rows`` for wide rows when some passes need only a few columns.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
