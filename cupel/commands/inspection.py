"""Read-only commands for inspecting the data layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.scans import compare_inferred_types
from cupel.bronze.uploads import read_upload_files
from cupel.datasets import (
    DATASETS,
    Dataset,
    get_dataset_by_name,
    filter_served_datasets,
)
from cupel.quality.reconciliation import reconcile
from cupel.silver.changes import diff_latest_snapshots
from cupel.silver.layer import SilverLayer
from cupel.silver.order_lines import ORDER_LINES, order_lines_folder
from cupel.silver.preview import preview
from cupel.sources.tables import create_local_df


def infer_command(
    spark: SparkSession, bronze: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Compare the column types inferred from bronze data with the declared types."""
    return compare_inferred_types(spark, bronze, datasets)


def lines_command(spark: SparkSession, files: str) -> DataFrame:
    """Read uploaded files as numbered lines, producing the upload_lines table used by the upload checks."""
    return read_upload_files(spark, files)


def preview_command(
    spark: SparkSession, silver: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Show five rows of each silver dataset."""
    layer = SilverLayer(spark, silver)
    return preview(
        spark,
        {
            dataset.name: layer.read(dataset)
            for dataset in filter_served_datasets(datasets)
        },
    )


def reconcile_command(
    spark: SparkSession,
    bronze: str,
    silver: str,
    dataset: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Reconcile a silver dataset against bronze, counting missing and extra rows."""
    return reconcile(
        bronze, SilverLayer(spark, silver), get_dataset_by_name(dataset, datasets)
    )


def changes_command(spark: SparkSession, silver: str, dataset: str) -> DataFrame:
    """List the rows deleted and inserted between the last two snapshots of a silver dataset."""
    return diff_latest_snapshots(SilverLayer(spark, silver).folder(dataset))


def superseded_command(spark: SparkSession, silver: str, dataset: str) -> DataFrame:
    """List a silver dataset's superseded folders so a retention policy can expire them."""
    layer = SilverLayer(spark, silver)
    folder = (
        order_lines_folder(layer) if dataset == ORDER_LINES else layer.folder(dataset)
    )
    return create_local_df(
        spark, [(path,) for path in folder.superseded()], "path string"
    )
