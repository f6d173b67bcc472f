"""Exact distinct counts at every level of a hierarchy, without replicating the rows for each level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_first_occurrences(
    df: DataFrame, hierarchy: Sequence[str], value_col: str
) -> DataFrame:
    """Compute counts per leaf of ``hierarchy`` that sum to the distinct non-null count of ``value_col`` at any level.

    With a value's rows sorted by hierarchy path, a row is a first occurrence at a level if the previous row
    differs in that level's columns. The column ``<value_col>_new_<n>`` counts first occurrences at
    depth ``n``. ``df`` should be pre-aggregated to about one row per value and leaf.
    """
    window = Window.partitionBy(value_col).orderBy(*hierarchy)
    with_previous = df.where(F.col(value_col).isNotNull()).withColumn(
        "previous", F.lag(F.struct(*hierarchy)).over(window)
    )
    is_first = [F.col("previous").isNull()]
    for name in hierarchy:
        is_first.append(is_first[-1] | ~F.col("previous")[name].eqNullSafe(F.col(name)))
    return with_previous.groupBy(*hierarchy).agg(
        *(
            F.count_if(flag).alias(f"{value_col}_new_{n}")
            for n, flag in enumerate(is_first)
        )
    )


def rollup_depth(hierarchy: Sequence[str]) -> Column:
    """Return the number of ``hierarchy`` columns that a rollup row is grouped by."""
    return len(hierarchy) - F.bit_count(F.grouping_id())


def distinct_count(hierarchy: Sequence[str], value_col: str) -> Column:
    """Return an aggregate for the distinct count of ``value_col`` at each level of a ``count_first_occurrences`` rollup."""
    counts_by_level = F.array(
        *(F.sum(f"{value_col}_new_{n}") for n in range(len(hierarchy) + 1))
    )
    return F.zeroifnull(F.get(counts_by_level, rollup_depth(hierarchy)))
