"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator. Select the result as a column.

    Predicate pushdown inlines a derived column's entire expression into any filter on that column,
    duplicating the work. A filter on a generator's output cannot be pushed below the generator.
    """
    return F.explode(F.array(expr))
