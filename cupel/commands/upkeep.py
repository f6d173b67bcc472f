"""Maintenance commands that modify existing silver datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.datasets import CUSTOMERS, DATASETS, SALES, Dataset, get_dataset_by_name
from cupel.gold.net_order_lines import publish_order_lines
from cupel.gold.views import GoldSchema
from cupel.plans.rollback import roll_back
from cupel.silver.customers import merge_updates, purge_closed_accounts
from cupel.silver.layer import ORDER_YEAR, SilverLayer
from cupel.silver.maintenance import (
    TARGET_FILE_BYTES,
    CompactionStats,
    backfill_year,
    cluster_dataset,
    compact,
)
from cupel.silver.order_lines import (
    merge_order_lines,
    order_lines_folder,
    read_order_lines,
)
from cupel.sources.csv_files import read_csv
from cupel.sources.tables import create_local_df


def merge_sales_command(
    spark: SparkSession, files: str, silver: str, batch_no: int
) -> DataFrame:
    """Merge a batch of sales files into the order lines, refresh their view, and return row counts per file year."""
    layer = SilverLayer(spark, silver)
    merge_order_lines(read_csv(spark, [files], SALES.schema), batch_no, layer)
    publish_order_lines(layer, GoldSchema(spark))
    return read_order_lines(layer).groupBy("file_year").count().orderBy("file_year")


def merge_customers_command(
    spark: SparkSession, updates: str, silver: str
) -> DataFrame:
    """Merge customer updates into the silver customers dataset and refresh its view."""
    layer = SilverLayer(spark, silver)
    customers_df = merge_updates(spark.read.parquet(updates), layer)
    GoldSchema(spark).publish(layer, [CUSTOMERS])
    return customers_df.selectExpr(
        "count(*) AS customers", "count(last_changed_at) AS ever_changed"
    )


def purge_command(spark: SparkSession, updates: str, silver: str) -> DataFrame:
    """Delete accounts marked as closed in ``updates`` from silver and its views, retaining their sales."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    report_df = purge_closed_accounts(spark.read.parquet(updates), layer)
    gold.publish(layer, [CUSTOMERS, SALES])
    if order_lines_folder(layer).current():
        publish_order_lines(layer, gold)
    return report_df


def backfill_command(
    spark: SparkSession, bronze: str, silver: str, year: int | None = None
) -> DataFrame:
    """Load sales partitioned by order year, or backfill a single year, and refresh the sales view."""
    sales_df = SALES.bronze_rows(spark, bronze)
    layer = SilverLayer(spark, silver)
    if year is None:
        layer.load(SALES, sales_df, by_year=True)
    else:
        backfill_year(sales_df, layer, year)
    GoldSchema(spark).publish(layer, [SALES])
    return layer.read(SALES).groupBy(ORDER_YEAR).count().orderBy(ORDER_YEAR)


def compact_command(
    spark: SparkSession, silver: str, dataset: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a silver dataset into larger files, deduplicating identical rows, and refresh its view."""
    layer = SilverLayer(spark, silver)
    stats = compact(layer.folder(dataset), file_bytes)
    GoldSchema(spark).serve(layer, [dataset])
    return create_local_df(
        spark, [stats], ", ".join(f"{name} bigint" for name in CompactionStats._fields)
    )


def cluster_command(
    spark: SparkSession,
    silver: str,
    dataset: str,
    columns: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Cluster a silver dataset's files by the columns that queries filter on, and refresh its view."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    cluster_dataset(layer.folder(dataset), columns, file_bytes)
    gold.serve(layer, [dataset])
    return gold.describe([dataset])


def rollback_command(
    spark: SparkSession,
    silver: str,
    dataset: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Roll back a silver dataset to its previous snapshot."""
    gold = GoldSchema(spark)
    roll_back(SilverLayer(spark, silver), gold, get_dataset_by_name(dataset, datasets))
    return gold.describe([dataset])
