"""Exact percentiles of low-cardinality values, such as day counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: Column | str,
) -> DataFrame:
    """Add the cumulative and total counts that ``histogram_percentile`` needs.

    ``histogram`` has one row per group and ``value_col``, so each window holds distinct values, not raw rows.
    """
    window = Window.partitionBy(*group_by)
    return histogram.withColumns(
        {
            "_rows_up_to": F.sum(count_col).over(window.orderBy(value_col)),
            "_rows_in_group": F.sum(count_col).over(window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` % of the group's rows at or below it."""
    meets_threshold = (F.col("_rows_up_to") > 0) & (
        F.col("_rows_up_to") * 100 >= F.col("_rows_in_group") * percent
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))
