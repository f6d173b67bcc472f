"""Tracking of dataset totals after each run, to show what the runs added or removed."""

from pyspark.sql import Column, DataFrame

from cupel.functions.numbers import total
from cupel.sources.scratch import materialize
from cupel.sources.tables import union_all


class RunLedger:
    """Point-in-time counts and sums, grouped by the ``group_by`` column."""

    def __init__(self, group_by: str):
        self._group_by = group_by
        self._entries: list[DataFrame] = []

    def record(self, rows: DataFrame, **measures: Column) -> None:
        """Aggregate ``measures`` over ``rows`` and materialize the result before a later run changes the files."""
        totals_df = rows.groupBy(self._group_by).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        self._entries.append(materialize(totals_df, "ledger"))

    def report(self) -> DataFrame:
        """Return one row per group with a column per recorded measure; 0 where the group had no rows."""
        entries_df = union_all(self._entries)
        return entries_df.groupBy(self._group_by).agg(
            *(total(name).alias(name) for name in entries_df.columns[1:])
        )
