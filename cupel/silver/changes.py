"""Diffs between a dataset's two latest snapshots, for validating a load or incrementally updating a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS
from cupel.functions.text import column
from cupel.operators.multisets import count_row_occurrences
from cupel.silver.customers import silver_customers_upsert
from cupel.silver.layer import SilverLayer
from cupel.sources.snapshots import SnapshotFolder


def diff_latest_snapshots(folder: SnapshotFolder) -> DataFrame:
    """Return the 'delete' and 'insert' rows that turn the previous snapshot into the current one.

    ``times`` is the number of occurrences to delete or insert. Only columns common to both snapshots are compared.
    """
    previous = folder.spark.read.parquet(folder.previous())
    current = folder.read()
    common_columns = [
        column(name) for name in current.columns if name in previous.columns
    ]
    row_counts = count_row_occurrences(
        _before=previous.select(*common_columns), _after=current.select(*common_columns)
    )
    delta = F.col("_after") - F.col("_before")
    change_type = F.when(delta > 0, "insert").otherwise("delete")
    return row_counts.where(delta != 0).select(
        change_type.alias("change"), F.abs(delta).alias("times"), *common_columns
    )


def silver_customers_delta(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Upsert the change feed into silver customers and return the resulting net deletes and inserts."""
    layer = SilverLayer(spark, silver)
    silver_customers_upsert(spark, data_dir, layer.root)
    return diff_latest_snapshots(layer.folder(CUSTOMERS.name))
