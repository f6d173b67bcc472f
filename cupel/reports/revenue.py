"""Revenue reports by order, month, day, geography and category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS, SALES, TERRITORIES
from cupel.facts import (
    cast_decimals_to_double,
    read_categorized_products,
    aggregate_low_cardinality_revenue,
    read_dated_sales,
    has_order_number,
    aggregate_product_totals,
    aggregate_revenue,
    build_territory_date_spine,
    compute_amount,
    with_geography,
    with_revenue,
)
from cupel.functions.dates import to_month_index, month_start, read_date
from cupel.functions.numbers import total
from cupel.operators.rollup import distinct_count, count_first_occurrences, rollup_depth

GEOGRAPHY_HIERARCHY = ("continent", "country", "region")

ACTIVE_DAYS = 28


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its earliest date, customer, line and distinct product counts, units and revenue.

    ``unpriced_lines`` counts lines missing a quantity, a known product or a price; these add no revenue.
    """
    sales = SALES.source_rows(spark, data_dir).where(has_order_number())
    orders = (
        with_revenue(sales, PRODUCTS.source_rows(spark, data_dir))
        .groupBy("order_number")
        .agg(
            F.min(read_date("order_date")).alias("order_date"),
            F.min("customer_key").alias("customer_key"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_key").alias("products"),
            F.count_if(
                F.col("order_quantity").isNull() | F.col("product_price").isNull()
            ).alias("unpriced_lines"),
            total("order_quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return cast_decimals_to_double(orders)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and profit, with year-to-date, previous-month and same-month-last-year revenue."""
    product_totals = aggregate_product_totals(
        read_dated_sales(spark, data_dir),
        [month_start("order_date").alias("order_month")],
    )
    monthly_totals = (
        product_totals.join(
            PRODUCTS.source_rows(spark, data_dir), "product_key", "left"
        )
        .groupBy("order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(compute_amount("units")).alias("revenue"),
            total(
                F.col("units") * (F.col("product_price") - F.col("product_cost"))
            ).alias("profit"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(to_month_index("order_month"))
    report = monthly_totals.select(
        F.year("order_month").alias("year"),
        F.month("order_month").alias("month"),
        "line_count",
        "revenue",
        "profit",
        F.sum("revenue")
        .over(month_window.partitionBy(F.year("order_month")))
        .alias("year_to_date_revenue"),
        F.sum("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.sum("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("previous_year_revenue"),
    )
    return cast_decimals_to_double(report)


def daily_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per territory and calendar day, with rolling 7- and 28-day sums and 28-day active customers."""
    sales = read_dated_sales(spark, data_dir).withColumnRenamed(
        "order_date", "calendar_date"
    )
    group_keys = ["territory_key", "calendar_date"]
    daily_totals = (
        build_territory_date_spine(spark, data_dir)
        .select(*group_keys, F.lit(True).alias("reported"))
        .unionByName(
            aggregate_revenue(sales, PRODUCTS.source_rows(spark, data_dir), group_keys),
            allowMissingColumns=True,
        )
        .unionByName(_active_customer_deltas(sales), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("reported").alias("reported"),
            total("revenue").alias("revenue"),
            total("step").alias("step"),
        )
    )
    territory_window = Window.partitionBy("territory_key").orderBy(
        F.unix_date("calendar_date")
    )
    rolling_metrics = {
        "revenue_7d": F.sum("revenue").over(territory_window.rangeBetween(-6, 0)),
        "revenue_28d": F.sum("revenue").over(
            territory_window.rangeBetween(1 - ACTIVE_DAYS, 0)
        ),
        "customers_28d": F.sum("step").over(territory_window),
    }
    return cast_decimals_to_double(
        daily_totals.withColumns(rolling_metrics)
        .where("reported")
        .drop("reported", "step")
    )


def _active_customer_deltas(sales: DataFrame) -> DataFrame:
    """Emit +1 on the day a customer becomes active in a territory and -1 on the day they become inactive.

    A running sum of these deltas gives the exact distinct count without exploding each visit into 28 windows.
    """
    visits = (
        sales.where("customer_key IS NOT NULL")
        .select("territory_key", "customer_key", "calendar_date")
        .distinct()
    )
    day = F.col("calendar_date")
    customer_window = Window.partitionBy("territory_key", "customer_key")

    def has_activity_gap(other_day: Column) -> Column:
        return F.coalesce(
            F.abs(F.datediff(day, other_day.over(customer_window.orderBy(day))))
            >= ACTIVE_DAYS,
            F.lit(True),
        )

    transitions = visits.withColumns(
        {
            "turns_active": has_activity_gap(F.lag(day)),
            "lapses": has_activity_gap(F.lead(day)),
        }
    )
    deltas = F.stack(
        F.lit(2),
        day,
        F.col("turns_active").cast("int"),
        F.date_add(day, ACTIVE_DAYS),
        -F.col("lapses").cast("int"),
    )
    return transitions.select(
        "territory_key", deltas.alias("calendar_date", "step")
    ).where("step != 0")


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line, order and customer counts and revenue by region, country, continent and grand total.

    Sales with an unknown territory are grouped under null names; ``level`` distinguishes them from subtotals.
    """
    sales = SALES.source_rows(spark, data_dir)
    territories = TERRITORIES.source_rows(spark, data_dir)
    territory_revenue = aggregate_low_cardinality_revenue(
        sales, PRODUCTS.source_rows(spark, data_dir), ["territory_key"]
    )
    region_metrics = with_geography(territory_revenue, territories)
    for key_column, df in {
        "order_number": sales.where(has_order_number()),
        "customer_key": sales,
    }.items():
        region_keys = with_geography(
            df.select("territory_key", key_column).distinct(), territories
        )
        region_metrics = region_metrics.unionByName(
            count_first_occurrences(region_keys, GEOGRAPHY_HIERARCHY, key_column),
            allowMissingColumns=True,
        )

    report = region_metrics.rollup(*GEOGRAPHY_HIERARCHY).agg(
        F.get(
            F.lit(["total", *GEOGRAPHY_HIERARCHY]), rollup_depth(GEOGRAPHY_HIERARCHY)
        ).alias("level"),
        F.sum("line_count").alias("line_count"),
        distinct_count(GEOGRAPHY_HIERARCHY, "order_number").alias("orders"),
        distinct_count(GEOGRAPHY_HIERARCHY, "customer_key").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )
    return cast_decimals_to_double(
        report.select(
            "level",
            *GEOGRAPHY_HIERARCHY,
            "line_count",
            "orders",
            "customers",
            "revenue",
        )
    )


def category_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's yearly revenue by quarter, with its share of the year. Unknown categories form one group."""
    periods = [
        F.year("order_date").alias("order_year"),
        F.quarter("order_date").alias("quarter"),
    ]
    product_totals = aggregate_product_totals(
        read_dated_sales(spark, data_dir), periods
    )
    quarter_columns = [
        total(F.when(F.col("quarter") == n, compute_amount("units"))).alias(
            f"q{n}_revenue"
        )
        for n in (1, 2, 3, 4)
    ]
    category_totals = (
        product_totals.join(
            read_categorized_products(spark, data_dir), "product_key", "left"
        )
        .groupBy("order_year", "product_category_key", "category_name")
        .agg(*quarter_columns, F.sum(compute_amount("units")).alias("revenue"))
    )
    year_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    share = F.try_divide(F.col("revenue").cast("double"), year_revenue.cast("double"))
    return cast_decimals_to_double(
        category_totals.withColumn("year_share", share).drop("revenue")
    )
