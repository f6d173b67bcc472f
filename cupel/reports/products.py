"""Reports on product sales, returns and slow-moving stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS, RETURNS, SALES, TERRITORIES
from cupel.facts import (
    cast_decimals_to_double,
    filter_valid_dates,
    read_dated_sales,
    aggregate_product_totals,
    compute_amount,
    with_geography,
)
from cupel.functions.numbers import total
from cupel.operators.graphs import resolve_chains
from cupel.operators.histogram import histogram_percentile, with_cumulative_counts
from cupel.operators.latest import top_k_per_key
from cupel.operators.lookup import lookup_join
from cupel.operators.running import OrderedBlocks
from cupel.sources.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue per country and year, breaking ties by lowest product key."""
    sales = with_geography(
        read_dated_sales(spark, data_dir), TERRITORIES.source_rows(spark, data_dir)
    )
    product_totals = aggregate_product_totals(
        sales.where("country IS NOT NULL"),
        ["country", F.year("order_date").alias("order_year")],
    )
    product_revenue = product_totals.join(
        PRODUCTS.source_rows(spark, data_dir), "product_key"
    ).withColumn("revenue", compute_amount("units"))
    top_products = top_k_per_key(
        product_revenue,
        ["country", "order_year"],
        [F.desc("revenue"), "product_key"],
        top,
        "revenue_rank",
    )
    return cast_decimals_to_double(
        top_products.select(
            "country",
            "order_year",
            "revenue_rank",
            "product_key",
            "product_name",
            "units",
            "revenue",
        )
    )


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold (by order year), units returned (by return year), return rate and net revenue per product."""
    sales = read_dated_sales(spark, data_dir).select(
        "product_key", F.year("order_date").alias("year"), "order_quantity"
    )
    returns = filter_valid_dates(
        RETURNS.source_rows(spark, data_dir), "return_date"
    ).select("product_key", F.year("return_date").alias("year"), "return_quantity")
    units = (
        sales.unionByName(returns, allowMissingColumns=True)
        .where("product_key IS NOT NULL")
        .groupBy("product_key", "year")
        .agg(
            total("order_quantity").alias("sold_units"),
            total("return_quantity").alias("returned_units"),
        )
    )
    sold_units = F.col("sold_units")
    returned_units = F.col("returned_units")
    report = units.join(
        PRODUCTS.source_rows(spark, data_dir), "product_key", "left"
    ).select(
        *units.columns,
        F.when(sold_units > 0, returned_units / sold_units).alias("return_rate"),
        ((sold_units - returned_units) * F.col("product_price")).alias("net_revenue"),
    )
    return cast_decimals_to_double(report)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    product_totals = aggregate_product_totals(SALES.source_rows(spark, data_dir)).join(
        PRODUCTS.source_rows(spark, data_dir), "product_key"
    )
    product_revenue = product_totals.select(
        "product_key", compute_amount("units").alias("revenue")
    ).where("revenue > 0")
    blocks = OrderedBlocks.split(
        product_revenue.withColumn("descending", -F.col("revenue")),
        [],
        ["descending", "product_key"],
    )
    ranked = blocks.with_preceding(
        products_before=(F.sum, F.lit(1)), revenue_before=(F.sum, "revenue")
    ).rows

    preceding_revenue = F.zeroifnull("revenue_before")
    total_revenue = F.col("overall")
    class_exprs = [
        F.when(preceding_revenue * 100 < total_revenue * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    report = ranked.withColumn(
        "overall", blocks.rows.agg(F.sum("revenue")).scalar()
    ).select(
        "product_key",
        "revenue",
        (F.zeroifnull("products_before") + 1).alias("revenue_rank"),
        (
            (preceding_revenue + F.col("revenue")).cast("double")
            / total_revenue.cast("double")
        ).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )
    return cast_decimals_to_double(report)


def dormant_products(
    spark: SparkSession,
    data_dir: str,
    report_day: str = "2024-12-31",
    idle_days: int = 180,
) -> DataFrame:
    """Return products that, as of ``report_day``, had never sold or last sold at least ``idle_days`` days earlier."""
    as_of_date = F.lit(report_day).cast("date")
    sales = read_dated_sales(spark, data_dir).where(
        (F.col("order_quantity") > 0) & (F.col("order_date") <= as_of_date)
    )
    last_sales = sales.groupBy("product_key").agg(
        F.max("order_date").alias("last_sale_date")
    )
    days_since_sale = F.datediff(as_of_date, "last_sale_date")
    return (
        PRODUCTS.source_rows(spark, data_dir)
        .join(last_sales, "product_key", "left")
        .where(days_since_sale.isNull() | (days_since_sale >= idle_days))
        .select(
            "product_key",
            F.when(days_since_sale.isNull(), "never_sold")
            .otherwise("dormant")
            .alias("status"),
            "last_sale_date",
            days_since_sale.alias("idle_days"),
        )
    )


def stock_age_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of days from stock date to order date per subcategory.

    Rows stocked after their order date are counted in ``negative_rows`` and excluded from the other metrics.
    """
    sales = filter_valid_dates(read_dated_sales(spark, data_dir), "stock_date")
    stock_ages = sales.select(
        "product_key", F.datediff("order_date", "stock_date").alias("age")
    )
    subcategories = PRODUCTS.source_rows(spark, data_dir).select(
        "product_key", "product_subcategory_key"
    )
    histogram = (
        lookup_join(stock_ages, subcategories, "product_key")
        .groupBy("product_subcategory_key", "age")
        .count()
    )
    valid_count = F.when(F.col("age") >= 0, F.col("count"))
    return (
        with_cumulative_counts(
            histogram, ["product_subcategory_key"], "age", valid_count
        )
        .groupBy("product_subcategory_key")
        .agg(
            (F.sum("count") - total(valid_count)).alias("negative_rows"),
            total(valid_count).alias("line_count"),
            (F.sum(valid_count * F.col("age")) / F.sum(valid_count)).alias("mean_days"),
            histogram_percentile("age", 50).alias("median_days"),
            histogram_percentile("age", 90).alias("p90_days"),
        )
    )


def product_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's successor chain to the current product, and sum units sold per lineage.

    ``status`` is 'resolved', 'dangling' if the terminal product references a successor missing from
    the catalogue, or 'loop' if the chain runs into a cycle.
    """
    products = PRODUCTS.source_rows(spark, data_dir).select(
        "product_key", "replaced_by_key"
    )
    successor_lookup = products.select(
        F.col("product_key").alias("replaced_by_key"),
        F.col("product_key").alias("successor"),
    )
    edges = lookup_join(products, successor_lookup, "replaced_by_key").select(
        F.col("product_key").alias("node"), "successor"
    )
    chains = resolve_chains(edges).toDF("product_key", "current_product_key", "hops")
    units_sold = aggregate_product_totals(SALES.source_rows(spark, data_dir)).select(
        "product_key", "units"
    )
    members = materialize(chains.join(units_sold, "product_key", "left"), "lineages")

    terminal_statuses = products.select(
        F.col("product_key").alias("current_product_key"),
        F.when(F.col("replaced_by_key").isNull(), "resolved")
        .otherwise("dangling")
        .alias("status"),
    )
    lineages = members.groupBy("current_product_key").agg(
        total("units").alias("lineage_units")
    )
    lineages = materialize(
        lineages.join(terminal_statuses, "current_product_key"), "lineages"
    )
    return lookup_join(members, lineages, "current_product_key").select(
        "product_key",
        "current_product_key",
        F.col("hops").cast("int"),
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.zeroifnull("units").alias("own_units"),
        "lineage_units",
    )
