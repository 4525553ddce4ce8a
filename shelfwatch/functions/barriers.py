"""Optimizer barrier that prevents evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns in a single-row generator to block predicate pushdown.

    Pushing down a filter on a plain column inlines the column's full expression at every reference,
    so the plan grows exponentially across chained projections. The generator also splits the
    generated code into methods small enough for the JIT compiler.
    """
    return inline(array(struct(*columns)))
