"""Prevent repeated evaluation of column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` as a top-level column that is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a column's expression into the filter. Repeated inlining can make the
    generated code too large for the JVM to compile. A generator acts as a pushdown barrier.
    """
    return explode(array(expr))
