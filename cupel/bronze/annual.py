"""Partition a sales table into one CSV folder per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.functions.dates import read_date
from cupel.functions.numbers import total
from cupel.session import unsorted_writes
from cupel.sources import storage
from cupel.sources.csv_files import csv_writer, parse_chunks
from cupel.sources.csv_pieces import CsvFiles
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder

SALES_FOLDER_PREFIX = "Sales_"
UNDATED_SUFFIX = "undated"


def split_by_order_year(sales_df: DataFrame, target: SnapshotFolder) -> str:
    """Write each row unchanged to 'Sales_<order year>' or 'Sales_undated', and return the parent path.

    Runs in a single pass with no shuffle or sort. The parent path can be read as a bronze location. A rerun
    replaces all folders together, so no stale folder remains for a year that no longer has rows.
    """
    # Year 0 is the sentinel for undated rows, since no parseable date has that year.
    with_year_df = sales_df.withColumn(
        "order_year", F.zeroifnull(F.year(read_date("order_date")))
    )
    with target.draft() as path, unsorted_writes(sales_df.sparkSession):
        csv_writer(with_year_df, partition_by=["order_year"]).save(path)
        for year in storage.numbered(target.spark, path, "order_year="):
            folder_name = SALES_FOLDER_PREFIX + (
                f"{year:04d}" if year else UNDATED_SUFFIX
            )
            storage.move(
                target.spark,
                storage.join(path, f"order_year={year}"),
                storage.join(path, folder_name),
            )
    return path


def summarize_annual_folders(spark: SparkSession, parent_dir: str) -> DataFrame:
    """Return each annual folder's row count, units and ``moved_rows`` (rows from another year's source file)."""
    sales_df = parse_chunks(
        CsvFiles.below(spark, [parent_dir]).pieces(), SALES.schema, F.col("path")
    )
    files_df = sales_df.groupBy("path", "file_year").agg(
        F.count("*").alias("rows"), F.sum("order_quantity").alias("units")
    )
    folder = F.element_at(F.split("path", "/"), -2)
    matches_file_year = (
        F.substring_index(folder, "_", -1)
        .try_cast("int")
        .eqNullSafe(F.col("file_year"))
    )
    return files_df.groupBy(folder.alias("folder")).agg(
        F.sum("rows").alias("row_count"),
        total("units").alias("units"),
        total(F.when(~matches_file_year, F.col("rows"))).alias("moved_rows"),
    )


def bronze_split_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Partition the sales in ``data_dir`` by order year so late-arriving rows land in the correct folder."""
    folder = SnapshotFolder(spark, target or scratch_folder(spark, "annual-sales"))
    return summarize_annual_folders(
        spark, split_by_order_year(SALES.source_rows(spark, data_dir), folder)
    )
