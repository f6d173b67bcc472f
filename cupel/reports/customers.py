"""Reports on customer value, purchase frequency and retention.

Sales can be heavily skewed towards one account, such as the walk-in counter. Each report first
aggregates an account to a bounded number of rows, or distributes its rows across ordered blocks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS, PRODUCTS, SALES
from cupel.facts import (
    cast_decimals_to_double,
    read_customer_sales,
    read_dated_sales,
    has_order_number,
    aggregate_revenue,
    with_revenue,
)
from cupel.functions.dates import to_month_index, month_start, read_date
from cupel.operators.running import OrderedBlocks
from cupel.silver.customer_history import build_customer_events
from cupel.silver.customers import UPDATE_ORDER, read_updates
from cupel.sources.scratch import materialize_with_metrics

SCORE_BINS = 5


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's order count, revenue, first and last order dates, and top product by line count."""
    sales = SALES.source_rows(spark, data_dir).where("customer_key IS NOT NULL")
    totals = (
        with_revenue(
            sales.withColumn("order_date", read_date("order_date")),
            PRODUCTS.source_rows(spark, data_dir),
        )
        .groupBy("customer_key")
        .agg(
            F.count_distinct(F.when(has_order_number(), F.col("order_number"))).alias(
                "orders"
            ),
            F.sum("revenue").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    line_counts = (
        sales.where("product_key IS NOT NULL")
        .groupBy("customer_key", "product_key")
        .count()
    )
    favourites = line_counts.groupBy("customer_key").agg(
        F.min_by("product_key", F.struct(-F.col("count"), "product_key")).alias(
            "favourite_product_key"
        )
    )
    accounts = CUSTOMERS.source_rows(spark, data_dir).select("customer_key")
    report = accounts.join(totals, "customer_key", "left").join(
        favourites, "customer_key", "left"
    )
    return cast_decimals_to_double(report).fillna(0, ["orders", "revenue"])


def compute_rfm_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_days`` and ``revenue`` per customer, as of the latest date in dated ``sales``."""
    daily_revenue = aggregate_revenue(sales, products, ["customer_key", "order_date"])
    totals = daily_revenue.groupBy("customer_key").agg(
        F.unix_date(F.max("order_date")).alias("last_day"),
        F.count("*").alias("order_days"),
        F.sum("revenue").alias("revenue"),
    )
    buyers, metrics = materialize_with_metrics(
        totals, "buyers", last_day=F.max("last_day")
    )
    recency = F.lit(metrics["last_day"]).cast("int") - F.col("last_day")
    return buyers.select(
        "customer_key", recency.alias("recency_days"), "order_days", "revenue"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 by quintile of recency, frequency and monetary value (RFM).

    A buyer outranks k quintiles if and only if their value exceeds the value at that rank. Only four
    exact cut points per metric are therefore needed, which avoids joining ranks back to the buyers.
    """
    buyers = compute_rfm_metrics(
        read_customer_sales(spark, data_dir), PRODUCTS.source_rows(spark, data_dir)
    )
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_days"),
        "m_score": F.col("revenue"),
    }
    values = buyers.select(
        *(
            value.cast("decimal(38,2)").alias(name)
            for name, value in score_inputs.items()
        )
    )
    histogram = (
        values.unpivot([], None, "score", "value").groupBy("score", "value").count()
    )
    ranked = (
        OrderedBlocks.split(histogram, ["score"], ["value"])
        .with_preceding(worse=(F.sum, "count"))
        .rows
    )

    scaled_rank = (F.zeroifnull("worse") + F.col("count")) * SCORE_BINS
    buyer_count = buyers.count()
    cut_point_exprs = [
        F.min(F.when(scaled_rank >= k * buyer_count, F.col("value")))
        for k in range(1, SCORE_BINS)
    ]
    cut_points = dict(ranked.groupBy("score").agg(F.array(*cut_point_exprs)).collect())
    scores = {
        name: sum(
            ((value > cut_point).cast("int") for cut_point in cut_points.get(name, [])),
            F.lit(1),
        )
        for name, value in score_inputs.items()
    }
    return cast_decimals_to_double(buyers.withColumns(scores))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into cohorts by first order month, and compute the share of each cohort ordering in each month."""
    customer_months = (
        read_customer_sales(spark, data_dir)
        .select("customer_key", month_start("order_date").alias("month"))
        .distinct()
    )
    cohort_activity = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
    )
    months_since = to_month_index("month") - to_month_index("cohort_month")
    active_counts = cohort_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).count()
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        F.col("count").alias("active_customers"),
        (F.col("count") / cohort_size).alias("retention"),
    )


def customer_purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders by date and order number, with days since the previous one and running revenue."""
    sales = read_customer_sales(spark, data_dir).where(has_order_number())
    orders = (
        with_revenue(sales, PRODUCTS.source_rows(spark, data_dir))
        .groupBy("customer_key", "order_number")
        .agg(F.min("order_date").alias("order_date"), F.sum("revenue").alias("revenue"))
    )
    sequenced = OrderedBlocks.split(
        orders, ["customer_key"], ["order_date", "order_number"]
    ).with_preceding(
        earlier_orders=(F.sum, F.lit(1)),
        previous_date=(F.max, "order_date"),
        earlier_revenue=(F.sum, "revenue"),
    )
    report = sequenced.rows.select(
        *orders.columns,
        (F.zeroifnull("earlier_orders") + 1).alias("order_no"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        (F.zeroifnull("earlier_revenue") + F.col("revenue")).alias("running_revenue"),
    )
    return cast_decimals_to_double(report)


def sales_by_occupation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly line count and revenue by account state and occupation as of the start of the order date.

    Sales and states are each aggregated to one row per customer and day, then scanned in one ordered
    pass. This implements an as-of join whose window partitions are bounded by the number of days.
    """
    group_keys = ["customer_key", "order_date"]
    daily_sales = aggregate_revenue(
        read_dated_sales(spark, data_dir),
        PRODUCTS.source_rows(spark, data_dir),
        group_keys,
    )
    # An update takes effect the next day. Export rows have a null date, so they sort first.
    states = (
        build_customer_events(
            CUSTOMERS.source_rows(spark, data_dir), read_updates(spark, data_dir)
        )
        .groupBy(
            "customer_key", F.date_add(F.to_date("changed_at"), 1).alias("order_date")
        )
        .agg(
            F.max_by(
                F.struct("is_deleted", "occupation"), F.struct(*UPDATE_ORDER)
            ).alias("state")
        )
    )
    as_of_window = Window.partitionBy("customer_key").orderBy(
        "order_date", F.col("state").isNull()
    )
    timeline = daily_sales.unionByName(states, allowMissingColumns=True).withColumn(
        "state",
        F.last("state", ignorenulls=True).over(
            as_of_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    is_closed = F.col("state.is_deleted")
    report = (
        timeline.where("line_count IS NOT NULL")
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.when(is_closed, "closed")
            .when(~is_closed, "open")
            .otherwise("unknown")
            .alias("account_state"),
            F.when(~is_closed, F.col("state.occupation")).alias("occupation"),
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
    return cast_decimals_to_double(report)
