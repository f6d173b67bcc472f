"""Audits for data that is missing from the reports or double-counted in them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.bronze.uploads import read_upload_lines, read_upload_manifest
from cupel.datasets import PRODUCTS, SALES, TERRITORIES
from cupel.facts import (
    cast_decimals_to_double,
    aggregate_low_cardinality_revenue,
    has_order_number,
)
from cupel.functions.dates import month_start
from cupel.operators.grouping import aggregate_small_groups
from cupel.operators.latest import latest_rows
from cupel.silver.order_lines import LINE_KEY, PRECEDENCE_COLUMNS, select_keyed_lines
from cupel.sources.manifest import SOURCE, judge_entries


def uploads_unlanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded files with no valid manifest entry, whose sales are therefore never ingested.

    ``reason`` is 'unlisted', or the comma-separated validation results of the file's manifest entries.
    """
    lines_df = read_upload_lines(spark, data_dir)
    files_df = lines_df.groupBy("file_url").agg(
        F.count("*").alias("line_count"), F.min("uploaded_at").alias("arrived_at")
    )
    manifest_df = judge_entries(read_upload_manifest(spark, data_dir))
    file_verdicts_df = manifest_df.groupBy(F.col(SOURCE).alias("file_url")).agg(
        F.collect_set("verdict").alias("verdicts")
    )
    verdicts = F.coalesce(F.sort_array("verdicts"), F.lit(["unlisted"]))
    unlanded_df = files_df.join(file_verdicts_df, "file_url", "left").where(
        ~F.array_contains(verdicts, "ok")
    )
    return unlanded_df.select(
        *files_df.columns, F.array_join(verdicts, ",").alias("reason")
    )


def sales_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose line item numbers aren't contiguous from 1, indicating a row or key lost upstream."""
    valid_lines_df = SALES.source_rows(spark, data_dir).where(
        has_order_number() & (F.col("order_line_item") >= 1)
    )
    orders_df = aggregate_small_groups(
        valid_lines_df,
        ["order_number"],
        F.max("order_line_item").alias("last_line_item"),
        (F.max("order_line_item") - F.count_distinct("order_line_item")).alias(
            "missing_lines"
        ),
        F.max("exported_at").alias("last_exported_at"),
    )
    return orders_df.where("missing_lines > 0")


def sales_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales export freshness and gaps per territory, to detect paused or stopped feeds.

    ``days_behind`` is how far a territory's last export lags the latest export of any territory, and
    ``longest_gap_days`` is the most consecutive days without an export between two of its exports.
    """
    sales_df = SALES.source_rows(spark, data_dir)
    export_days_df = sales_df.select(
        "territory_key", F.to_date("exported_at").alias("day")
    ).distinct()
    previous_export_day = F.lag("day").over(
        Window.partitionBy("territory_key").orderBy("day")
    )
    feed_stats_df = (
        export_days_df.withColumn("gap", F.datediff("day", previous_export_day) - 1)
        .groupBy("territory_key")
        .agg(
            F.count("*").alias("days"),
            F.max("day").alias("last_export_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    territories_df = TERRITORIES.source_rows(spark, data_dir).select(
        F.col("sales_territory_key").alias("territory_key")
    )
    territory_stats_df = territories_df.join(feed_stats_df, "territory_key", "left")
    return territory_stats_df.select(
        "territory_key",
        F.zeroifnull("days").alias("export_days"),
        "last_export_day",
        F.datediff(
            territory_stats_df.agg(F.max("last_export_day")).scalar(), "last_export_day"
        ).alias("days_behind"),
        "longest_gap_days",
    )


def sales_repeat_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly row counts and revenue are overstated by double-counting re-sent and corrected lines.

    The baseline is the latest version of each order line. Rows without a key or a parseable date are excluded.
    """
    lines_df = select_keyed_lines(SALES.source_rows(spark, data_dir))
    products_df = PRODUCTS.source_rows(spark, data_dir)

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("order_month", month_start("order_date")).where(
            "order_month IS NOT NULL"
        )
        return aggregate_low_cardinality_revenue(dated_df, products_df, ["order_month"])

    exported_df = aggregate_by_month(lines_df).alias("exported")
    latest_df = aggregate_by_month(latest_rows(lines_df, LINE_KEY, PRECEDENCE_COLUMNS))
    report_df = exported_df.join(
        latest_df.alias("latest"), "order_month", "left"
    ).select(
        "order_month",
        "exported.line_count",
        "exported.revenue",
        (F.col("exported.line_count") - F.zeroifnull("latest.line_count")).alias(
            "repeated_lines"
        ),
        (F.col("exported.revenue") - F.zeroifnull("latest.revenue")).alias(
            "overstated_revenue"
        ),
    )
    return cast_decimals_to_double(report_df)
