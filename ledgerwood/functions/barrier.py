"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown through a projection inlines the projected expression at every reference
    in the filter. Spark doesn't do this for the output of a generator.
    """
    return F.explode(F.array(expr))
