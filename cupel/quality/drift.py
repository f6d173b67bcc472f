"""Data drift checks to verify that the annual sales files are comparable before they are combined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.functions.numbers import total
from cupel.operators.lookup import lookup_join
from cupel.sources.scratch import materialize

MONITORED_COLUMNS = (
    "order_line_item",
    "product_key",
    "customer_key",
    "territory_key",
    "order_quantity",
)


def measure_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compare the distributions of numeric ``columns`` between consecutive values of the integer column ``period``.

    ``new_values`` and ``lost_values`` count values found in only one of the two periods. ``shift`` is the
    total variation distance (the fraction of rows that must change for the distributions to match),
    treating null as a value. A period is omitted unless both it and the previous period have rows.
    """
    period_sizes_df = _with_previous_period_counts(
        df.groupBy(period).count(), period, []
    ).toDF(period, "row_count", "previous_row_count")
    period_sizes_df = materialize(
        period_sizes_df.where("row_count > 0 AND previous_row_count > 0"),
        "period-sizes",
    )
    unpivoted_df = df.unpivot(period, list(columns), "column_name", "value")
    value_counts_df = _with_previous_period_counts(
        unpivoted_df.groupBy(*unpivoted_df.columns).count(),
        period,
        ["column_name", "value"],
    )
    comparison_df = lookup_join(
        value_counts_df, period_sizes_df, period, count_keys_in=df
    ).where("row_count IS NOT NULL")

    current_count = F.col("now")
    previous_count = F.col("before")
    is_not_null = F.col("value").isNotNull()
    # A common denominator keeps the differences integral, so the sum is independent of aggregation order.
    current_size, previous_size = (
        F.col(name).cast("decimal(18,0)")
        for name in ("row_count", "previous_row_count")
    )
    total_abs_diff = F.sum(
        F.abs(current_count * previous_size - previous_count * current_size)
    )
    return comparison_df.groupBy(
        period, "column_name", "row_count", "previous_row_count"
    ).agg(
        total(F.when(~is_not_null, current_count)).alias("null_count"),
        F.count_if(is_not_null & (previous_count == 0)).alias("new_values"),
        F.count_if(is_not_null & (current_count == 0)).alias("lost_values"),
        (
            total_abs_diff.cast("double")
            / (2 * current_size * previous_size).cast("double")
        ).alias("shift"),
    )


def _with_previous_period_counts(
    counts_df: DataFrame, period: str, key: Sequence[str]
) -> DataFrame:
    """Return the current and previous period's ``count`` as ``now`` and ``before``, per period and ``key``."""
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), F.col(period), count, zero, F.try_add(period, F.lit(1)), zero, count
    )
    stacked_df = counts_df.select(*key, stacked_counts.alias(period, "now", "before"))
    return stacked_df.groupBy(period, *key).agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )


def sales_annual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the sales files' keys and quantities, to detect renumbering or unit changes."""
    return measure_drift(
        SALES.source_rows(spark, data_dir), "file_year", MONITORED_COLUMNS
    )
