"""Running aggregates over groups of any size.

A window function processes each group in a single task. To avoid that, the ordered rows are split into
blocks, the window runs per block, and groups that span blocks add the aggregate of earlier blocks as an offset.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# An aggregate function (F.sum, F.min or F.max) paired with its input column.
Aggregate = tuple[Callable[[Column | str], Column], Column | str]

_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows with a ``BLOCK_COLUMN`` that is non-decreasing in ``order_by`` order within each group.

    Each block is roughly one task's worth of data. ``order_by`` must be unique within a group.
    """

    rows: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def split(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedBlocks":
        """Range-partition ``df`` into even blocks. Materialized because recomputing would resample the boundaries."""
        partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned_df, "ordered-blocks"), group_by, order_by)

    def where(self, condition: Column) -> "OrderedBlocks":
        """Filter by ``condition`` and materialize the result, preserving block assignments."""
        return replace(
            self, rows=materialize(self.rows.where(condition), "ordered-blocks")
        )

    def numbered(self, name: str) -> "OrderedBlocks":
        """Add a 1-based row number within each group."""
        counts_df = self.with_preceding(**{name: (F.sum, F.lit(1))}).rows
        return replace(self, rows=counts_df.withColumn(name, F.zeroifnull(name) + 1))

    def with_preceding(self, **aggregates: Aggregate) -> "OrderedBlocks":
        """Add aggregates over the preceding rows in each group; null for the first row."""
        return self._accumulate(aggregates, F.asc)

    def with_following(self, **aggregates: Aggregate) -> "OrderedBlocks":
        """Add aggregates over the following rows in each group; null for the last row."""
        return self._accumulate(aggregates, F.desc)

    def _accumulate(
        self, aggregates: dict[str, Aggregate], direction: Callable[[str], Column]
    ) -> "OrderedBlocks":
        block_key = [*self.group_by, BLOCK_COLUMN]
        cross_block_window = _preceding_rows_window(
            self.group_by, [direction(BLOCK_COLUMN)]
        )
        in_block_window = _preceding_rows_window(
            block_key, [direction(name) for name in self.order_by]
        )

        block_totals_df = self.rows.groupBy(*block_key).agg(
            *(
                agg_func(values).alias(name)
                for name, (agg_func, values) in aggregates.items()
            )
        )
        offset_columns = [
            agg_func(name).over(cross_block_window).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ]
        # At most one group spans each block boundary, so there are fewer offsets to broadcast than blocks.
        offsets_df = block_totals_df.select(
            F.struct(*block_key).alias("_carry_key"),
            F.struct(*offset_columns).alias("_carry"),
            F.count("*").over(cross_block_window).alias("_other_blocks"),
        ).where("_other_blocks > 0")

        joined_df = self.rows.join(
            F.broadcast(offsets_df), F.struct(*block_key) == F.col("_carry_key"), "left"
        )
        running_aggregates = {
            name: _COMBINERS[agg_func](
                F.col("_carry")[name], agg_func(values).over(in_block_window)
            )
            for name, (agg_func, values) in aggregates.items()
        }
        return replace(
            self,
            rows=joined_df.withColumns(running_aggregates).drop(*offsets_df.columns),
        )


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[Column]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
