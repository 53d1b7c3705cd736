"""Helpers for columns of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. Exploding a one-element array blocks that predicate pushdown.
    """
    return F.explode(F.array(expr))
