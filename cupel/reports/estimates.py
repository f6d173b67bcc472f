"""Approximate reports built on mergeable sketches, which accept a small, bounded error to run in one cheap pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS, SALES
from cupel.facts import (
    read_customer_sales,
    read_dated_sales,
    has_order_number,
    with_revenue,
)
from cupel.functions.dates import month_start
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14

# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# A frequent-items sketch of this capacity has a count error below 0.1% of the row count.
TRACKED_KEYS = 4_096
HEAVY_HITTER_SHARE = 0.0075

# Pre-merge the per-partition sketches across this many tasks so that no single task merges them all.
MERGE_TASKS = 1_024

KEY_COLUMNS = ("customer_key", "product_key", "territory_key")


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate dated ``sales`` by territory and month into an exact ``line_count`` and a ``buyers`` HLL sketch."""
    return sales.groupBy(
        "territory_key", month_start("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge buyer sketches from one or more loads to estimate distinct buyers by territory, month, both and overall."""
    level = F.get(
        F.lit(["territory_month", "territory", "month", "total"]),
        F.grouping_id().cast("int"),
    )
    estimates = sketches.cube("territory_key", "order_month").agg(
        level.alias("level"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )
    return estimates.select(
        "level", "territory_key", "order_month", "line_count", "customers"
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a buyer sketch per territory and month, and estimate distinct buyers at every level from those sketches."""
    folder = SnapshotFolder(spark, target or scratch_folder(spark, "buyer-sketches"))
    return estimate_distinct_buyers(
        folder.replace(build_buyer_sketches(read_customer_sales(spark, data_dir)))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's order count and approximate median, 90th and 99th percentile order values."""
    sales = with_revenue(
        read_dated_sales(spark, data_dir).where(has_order_number()),
        PRODUCTS.source_rows(spark, data_dir),
    )
    orders = sales.groupBy("order_number").agg(
        month_start(F.min("order_date")).alias("order_month"),
        F.sum("revenue").cast("double").alias("value"),
    )
    percentiles = (50, 90, 99)
    monthly_stats = orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(
            "value", [percent / 100 for percent in percentiles], RANK_ACCURACY
        ).alias("values"),
    )
    percentile_columns = [
        F.col("values")[index].alias(f"p{percent}_value")
        for index, percent in enumerate(percentiles)
    ]
    return monthly_stats.select("order_month", "orders", *percentile_columns)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer, product and territory keys in sales, in one pass and without shuffling by key.

    Every value in at least 1% of its column's non-null rows is reported; values below 0.5% never are.
    """

    def summarize_column(name: str) -> Column:
        sketch = F.expr(f"approx_top_k_accumulate({name}, {TRACKED_KEYS})")
        return F.struct(sketch.alias("sketch"), F.count(name).alias("rows")).alias(name)

    sales = SALES.source_rows(spark, data_dir).withColumn(
        "task", F.spark_partition_id() % MERGE_TASKS
    )
    summaries = (
        sales.groupBy("task")
        .agg(*map(summarize_column, KEY_COLUMNS))
        .unpivot("task", None, "column_name", "summary")
    )
    # At most 1 / HEAVY_HITTER_SHARE values can qualify, and the sketch also tracks null.
    top_k = int(1 / HEAVY_HITTER_SHARE) + 2
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary.sketch, {TRACKED_KEYS}), {top_k})"
    )
    # The merge must be a grouped aggregation: in a global one, Spark fails on a partition that has no sketch.
    merged = summaries.groupBy("column_name").agg(
        frequent_items.alias("frequent"), F.sum("summary.rows").alias("total_rows")
    )
    key_counts = merged.select(
        "column_name",
        F.inline("frequent").alias("key_value", "estimated_rows"),
        "total_rows",
    )
    return key_counts.where(
        F.col("key_value").isNotNull()
        & (F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
    )
