"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection.
    Spark cannot push these filters past a generator, so this explodes a single-element array.
    """
    return explode(array(expr))
