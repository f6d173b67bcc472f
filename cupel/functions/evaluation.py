"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Spark inlines a projected expression into every filter that it pushes below the projection.
    A generator blocks that pushdown, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
