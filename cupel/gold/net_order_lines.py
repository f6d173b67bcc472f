"""Gold views of the latest version of each order line, both gross and net of returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS, RETURNS, SALES
from cupel.facts import has_order_number
from cupel.gold.views import GoldSchema
from cupel.operators.lookup import lookup_join
from cupel.operators.running import OrderedBlocks
from cupel.silver.layer import SilverLayer
from cupel.silver.order_lines import (
    ORDER_LINES,
    merge_order_lines,
    order_lines_folder,
    read_order_lines,
)
from cupel.sources.scratch import materialize

VIEW = "net_order_lines"
UNMATCHED_RETURNS = "unclaimed_returns"

_ORDER_PRODUCT_KEYS = ["source_order_number", "product_key"]
_LINE_COLUMNS = [
    "source_order_number",
    "order_line_item",
    "order_date",
    "product_key",
    "customer_key",
    "territory_key",
]


def publish_order_lines(silver: SilverLayer, gold: GoldSchema) -> None:
    """Publish the current snapshot of the merged order lines. Call again after each merge."""
    partitions = list(order_lines_folder(silver).current().values())
    gold.serve_folders(ORDER_LINES, partitions, read_order_lines(silver).schema)


def publish_net_order_lines(
    returns_df: DataFrame, products_df: DataFrame, silver: SilverLayer, gold: GoldSchema
) -> DataFrame:
    """Write and publish silver's order lines with their returned units, net units and net revenue.

    Returned units for each order and product are allocated in line item order, capped at each line's quantity.
    Unallocated units are written to ``unclaimed_returns``. A single order may span any number of Spark tasks.
    """
    order_number = F.when(has_order_number(), F.col("order_number")).alias(
        _ORDER_PRODUCT_KEYS[0]
    )
    grouped_returns = returns_df.where("return_quantity > 0").groupBy(
        order_number, "product_key"
    )
    return_totals_df = materialize(
        grouped_returns.agg(F.sum("return_quantity").alias("units")), "returned-units"
    )

    lines_df = lookup_join(
        read_order_lines(silver).select(*_LINE_COLUMNS, "order_quantity"),
        return_totals_df,
        _ORDER_PRODUCT_KEYS,
    )
    is_eligible = F.col("units").isNotNull() & (F.zeroifnull("order_quantity") > 0)
    eligible_blocks = OrderedBlocks.split(
        materialize(lines_df.where(is_eligible), "cited-lines"),
        _ORDER_PRODUCT_KEYS,
        ["order_line_item"],
    )
    remaining_units = F.greatest(F.col("units") - F.zeroifnull("ahead"), F.lit(0))
    cumulative_df = eligible_blocks.with_preceding(ahead=(F.sum, "order_quantity")).rows
    allocated_df = cumulative_df.select(
        *_LINE_COLUMNS,
        "order_quantity",
        F.least(remaining_units, F.col("order_quantity")).alias("returned_units")
    )
    all_lines_df = allocated_df.union(
        lines_df.where(~is_eligible).select(*_LINE_COLUMNS, "order_quantity", F.lit(0))
    )

    negated_sales_df = eligible_blocks.rows.groupBy(*_ORDER_PRODUCT_KEYS).agg(
        (-F.sum("order_quantity")).alias("units")
    )
    unmatched_df = (
        return_totals_df.union(negated_sales_df)
        .groupBy(*_ORDER_PRODUCT_KEYS)
        .agg(F.sum("units").alias("units"))
        .where("units > 0")
    )
    silver.folder(UNMATCHED_RETURNS).replace(unmatched_df)

    net_units = F.col("order_quantity") - F.col("returned_units")
    net_columns = {
        "net_units": net_units,
        "net_revenue": (net_units * F.col("product_price")).cast("double"),
    }
    priced_df = lookup_join(
        all_lines_df,
        products_df.select("product_key", "product_price"),
        "product_key",
        count_keys_in=lines_df,
    )
    silver.folder(VIEW).replace(
        priced_df.withColumns(net_columns).select(*all_lines_df.columns, *net_columns)
    )
    gold.serve_folder(VIEW, silver.folder(VIEW).current())
    return gold.read(VIEW)


def gold_net_order_lines(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Merge the sales in ``data_dir`` into order lines and publish them net of returns."""
    layer = SilverLayer(spark, silver)
    sales_df, returns_df, products_df = (
        dataset.source_rows(spark, data_dir) for dataset in (SALES, RETURNS, PRODUCTS)
    )
    merge_order_lines(sales_df, 0, layer)
    return publish_net_order_lines(returns_df, products_df, layer, GoldSchema(spark))
