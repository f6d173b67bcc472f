"""Shared business definitions for dated sales, orders, revenue and geography.

Reports read source data because silver's recoded order numbers no longer uniquely identify orders.
Duplicate rows and negative quantities are included. Monetary values stay decimal until a report's
final step, so sums, ranks and thresholds are exact to the cent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import (
    CALENDAR,
    CATEGORIES,
    PRODUCTS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
)
from cupel.functions.dates import read_date
from cupel.functions.evaluation import prevent_inlining
from cupel.functions.numbers import total
from cupel.functions.text import empty_to_null
from cupel.operators.lookup import lookup_join


def filter_valid_dates(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Parse ``date_col`` as a date and drop rows where it is missing or invalid."""
    return df.withColumn(date_col, prevent_inlining(read_date(date_col))).where(
        F.col(date_col).isNotNull()
    )


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales rows that have a valid order date."""
    return filter_valid_dates(SALES.source_rows(spark, data_dir))


def read_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dated sales with a non-null ``customer_key``, whether or not it matches a known customer."""
    return read_dated_sales(spark, data_dir).where(F.col("customer_key").isNotNull())


def has_order_number() -> Column:
    """Return whether ``order_number`` is neither null nor empty."""
    return F.col("order_number") != ""


def is_missing_line_key() -> Column:
    """Return whether a source sales row is missing its order number or line item."""
    return (
        empty_to_null(F.col("order_number")).isNull()
        | F.col("order_line_item").isNull()
    )


def compute_amount(quantity_col: str) -> Column:
    """Multiply ``quantity_col`` by ``product_price``, returning 0 if either is null."""
    return F.coalesce(F.col(quantity_col) * F.col("product_price"), F.lit(0))


def with_revenue(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``product_price`` and ``revenue`` to each sales row."""
    priced_df = lookup_join(
        sales_df, products_df.select("product_key", "product_price"), "product_key"
    )
    return priced_df.withColumn("revenue", compute_amount("order_quantity"))


def aggregate_product_totals(
    sales_df: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate ``line_count`` and ``units`` per product and group, which removes skew from top-selling products."""
    return sales_df.groupBy(*group_by, "product_key").agg(
        F.count("*").alias("line_count"), total("order_quantity").alias("units")
    )


def aggregate_low_cardinality_revenue(
    sales_df: DataFrame, products_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by low-cardinality keys, such as month.

    Sales are pre-aggregated with ``aggregate_product_totals``, so only the totals are joined to prices.
    """
    priced_df = aggregate_product_totals(sales_df, group_by).join(
        products_df, "product_key", "left"
    )
    return priced_df.groupBy(*group_by).agg(
        F.sum("line_count").alias("line_count"),
        F.sum(compute_amount("units")).alias("revenue"),
    )


def aggregate_revenue(
    sales_df: DataFrame, products_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Aggregate ``line_count``, ``units`` and ``revenue`` per group.

    Intended for high-cardinality keys, where pre-aggregating by product would save little.
    """
    priced_df = with_revenue(sales_df, products_df)
    return priced_df.groupBy(*group_by).agg(
        F.count("*").alias("line_count"),
        total("order_quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def with_geography(df: DataFrame, territories_df: DataFrame) -> DataFrame:
    """Add ``continent``, ``country`` and ``region`` by joining on ``territory_key``. Unmatched keys yield nulls."""
    return lookup_join(
        df,
        territories_df.withColumnRenamed("sales_territory_key", "territory_key"),
        "territory_key",
    )


def read_categorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products with ``product_category_key`` and ``category_name``, both null if the category is unknown."""
    products_df = PRODUCTS.source_rows(spark, data_dir)
    products_df = lookup_join(
        products_df,
        SUBCATEGORIES.source_rows(spark, data_dir),
        "product_subcategory_key",
    )
    products_df = lookup_join(
        products_df, CATEGORIES.source_rows(spark, data_dir), "product_category_key"
    )
    matched_category_key = F.when(
        F.col("category_name").isNotNull(), F.col("product_category_key")
    )
    return products_df.withColumn("product_category_key", matched_category_key)


def build_territory_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``territory_key`` and distinct ``calendar_date``, with the calendar's ``first_day``.

    A scalar subquery supplies the dates as a single array, which stays small: at most 366 entries per year.
    """
    dates_df = CALENDAR.source_rows(spark, data_dir).agg(
        F.collect_set(read_date("calendar_date"))
    )
    territories_df = TERRITORIES.source_rows(spark, data_dir).select(
        F.col("sales_territory_key").alias("territory_key"),
        dates_df.scalar().alias("days"),
    )
    return territories_df.withColumn("first_day", F.array_min("days")).select(
        "territory_key", "first_day", F.explode("days").alias("calendar_date")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double as the final step of a report."""
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
