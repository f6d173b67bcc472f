"""Audits for late-arriving sales data and volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.facts import read_dated_sales, build_territory_date_spine
from cupel.functions.dates import month_start
from cupel.functions.numbers import total
from cupel.operators.histogram import histogram_percentile, with_cumulative_counts

VERY_LATE_DAYS = 30

BASELINE_WEEKS = 8
# Counts above twice or below half the baseline are anomalous. This extra margin allows for small territories.
TOLERANCE_ROWS = 5


def sales_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days from order to export per order month, to help size the reload lookback window."""
    lag_days, row_count = F.col("lag"), F.col("rows")
    histogram_df = (
        read_dated_sales(spark, data_dir)
        .groupBy(
            month_start("order_date").alias("order_month"),
            F.datediff("exported_at", "order_date").alias("lag"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("file_year") != F.year("order_date")).alias("refiled"),
        )
    )
    return (
        with_cumulative_counts(histogram_df, ["order_month"], "lag", row_count)
        .groupBy("order_month")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(F.when(lag_days > 0, row_count)).alias("late_rows"),
            total(F.when(lag_days > VERY_LATE_DAYS, row_count)).alias("very_late_rows"),
            F.sum("refiled").alias("other_file_rows"),
            histogram_percentile("lag", 99).alias("p99_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each territory's daily volume as 'high', 'low' or 'normal' against the same weekday's 8-week median."""
    group_keys = ["territory_key", "calendar_date"]
    lookback_days = 7 * BASELINE_WEEKS
    spine_df = build_territory_date_spine(spark, data_dir).where(
        F.datediff("calendar_date", "first_day") >= lookback_days
    )
    sales_df = read_dated_sales(spark, data_dir).select(
        "territory_key", "order_date", F.lit(False)
    )
    daily_counts_df = (
        spine_df.select(*group_keys, F.lit(True).alias("reported"))
        .union(sales_df)
        .groupBy(*group_keys)
        .agg(
            F.count_if(~F.col("reported")).alias("line_count"),
            F.max("reported").alias("reported"),
        )
    )
    weekday_window = Window.partitionBy("territory_key", F.dayofweek("calendar_date"))
    baseline_window = weekday_window.orderBy(F.unix_date("calendar_date")).rangeBetween(
        -lookback_days, -1
    )
    prior_counts_desc = F.sort_array(
        F.collect_list("line_count").over(baseline_window), asc=False
    )
    # Days without rows are missing from the array. Zeros would sort last, so out-of-range entries count as zero.
    median_high, median_low = (
        F.zeroifnull(F.get("earlier", index))
        for index in (BASELINE_WEEKS // 2 - 1, BASELINE_WEEKS // 2)
    )
    line_count = F.col("line_count")
    baseline = (median_high + median_low) / 2
    flag = (
        F.when(line_count > 2 * baseline + TOLERANCE_ROWS, "high")
        .when(line_count < baseline / 2 - TOLERANCE_ROWS, "low")
        .otherwise("normal")
    )
    with_history_df = daily_counts_df.withColumn("earlier", prior_counts_desc).where(
        "reported"
    )
    return with_history_df.select(
        *group_keys, line_count, baseline.alias("baseline"), flag.alias("flag")
    )
