"""Denormalized sales table for BI tools."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import (
    CALENDAR,
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
    Dataset,
)
from cupel.gold.views import GoldSchema
from cupel.operators.lookup import lookup_join
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder

VIEW = "sales_star"


def join_dimensions(read_silver: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Join sales to the calendar, customer, product hierarchy and territory dimensions, and compute revenue.

    Unmatched keys yield nulls; no rows are dropped or duplicated. ``read_silver`` returns the silver
    DataFrame for a dataset, as ``SilverLayer.read`` does.
    """
    sales_df = read_silver(SALES)
    # Join the growing dimensions first, so any shuffle they need happens while rows are still narrow.
    dimensions = {
        "customer_key": read_silver(CUSTOMERS).select("customer_key", "full_name"),
        "product_key": read_silver(PRODUCTS).select(
            "product_key",
            "product_subcategory_key",
            "product_sku",
            "product_name",
            "product_price",
        ),
        # Deduplicate the calendar, as the source can list the same date in two formats.
        "order_date": read_silver(CALENDAR)
        .withColumnRenamed("calendar_date", "order_date")
        .distinct(),
        "territory_key": read_silver(TERRITORIES).withColumnRenamed(
            "sales_territory_key", "territory_key"
        ),
    }
    joined_df = sales_df
    for join_key, dimension_df in dimensions.items():
        joined_df = lookup_join(
            joined_df, dimension_df, join_key, count_keys_in=sales_df
        )
    joined_df = lookup_join(
        joined_df, read_silver(SUBCATEGORIES), "product_subcategory_key"
    )
    joined_df = lookup_join(joined_df, read_silver(CATEGORIES), "product_category_key")
    return joined_df.select(
        *(
            "order_number",
            "order_line_item",
            "order_date",
            "year",
            "month",
            "customer_key",
            "full_name",
        ),
        *(
            "product_key",
            "product_sku",
            "product_name",
            "subcategory_name",
            "category_name",
        ),
        *("territory_key", "region", "country", "continent", "order_quantity"),
        (F.col("order_quantity") * F.col("product_price"))
        .cast("double")
        .alias("revenue"),
    )


def publish_sales_star(
    read_silver: Callable[[Dataset], DataFrame], target: str, gold: GoldSchema
) -> DataFrame:
    """Replace the denormalized table at ``target`` and publish it as ``sales_star``."""
    folder = SnapshotFolder(gold.spark, target)
    folder.replace(join_dimensions(read_silver))
    gold.serve_folder(VIEW, folder.current())
    return gold.read(VIEW)


def gold_sales_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and publish the denormalized sales table from the source tables in ``data_dir``."""
    target = target or scratch_folder(spark, "sales-star")
    return publish_sales_star(
        lambda dataset: dataset.silver_rows(spark, data_dir), target, GoldSchema(spark)
    )
