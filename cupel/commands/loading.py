"""Commands that load data into bronze and silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.landing import land_exports, landing_report
from cupel.bronze.remote import WebHost, fetch_sources, require_transfers
from cupel.bronze.uploads import read_upload_files
from cupel.datasets import DATASETS, SALES, Dataset, filter_served_datasets
from cupel.gold.views import GoldSchema
from cupel.plans.daily_load import daily_load
from cupel.plans.full_load import full_load
from cupel.plans.releases import publish_release
from cupel.plans.resumable_load import LoadProgress, build_progress_report, resume_load
from cupel.silver.incremental import load_new_sales
from cupel.silver.layer import SilverLayer, build_silver
from cupel.silver.uploads import load_uploads
from cupel.sources.manifest import read_manifest
from cupel.sources.table_folders import WriteMode
from cupel.sources.tables import create_local_df


def load_command(
    spark: SparkSession,
    source: str,
    bronze: str,
    silver: str,
    manifest: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    mode: WriteMode = "replace",
    strict_dates: bool = False,
    require_sources: bool = False,
    open_folders: bool = False,
) -> DataFrame:
    """Run a full load of the source exports through bronze and silver to the gold views.

    The source is a folder or a URL. The manifest defaults to manifest.json in the source folder.
    """
    checks = {"strict_dates": strict_dates, "require_sources": require_sources}
    options = {"mode": mode, "open_folders": open_folders, **checks}
    return full_load(
        spark,
        _resolve_source(source),
        bronze,
        silver,
        manifest=manifest,
        datasets=datasets,
        **options
    ).datasets


def daily_command(
    spark: SparkSession,
    source: str,
    bronze: str,
    silver: str,
    manifest: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    open_folders: bool = False,
) -> DataFrame:
    """Incrementally load new source data through to the gold views, and merge the order lines."""
    options = {"manifest": manifest, "datasets": datasets, "open_folders": open_folders}
    return daily_load(spark, _resolve_source(source), bronze, silver, **options)


def _resolve_source(source: str) -> str | WebHost:
    return WebHost(source) if source.startswith(("http://", "https://")) else source


def land_command(
    spark: SparkSession, manifest: str, source: str, bronze: str
) -> DataFrame:
    """Copy the exports listed in a manifest to bronze."""
    return landing_report(spark, land_exports(spark, manifest, source, bronze))


def fetch_command(
    spark: SparkSession,
    manifest: str,
    base_url: str,
    bronze: str,
    only_absent: bool = False,
) -> DataFrame:
    """Download the files listed in a manifest from a web host to bronze.

    If any transfer fails, the command fails after the remaining transfers finish.
    """
    receipts_df = fetch_sources(
        read_manifest(spark, manifest),
        WebHost(base_url),
        bronze,
        refetch=not only_absent,
    )
    require_transfers(receipts_df)
    return receipts_df


def silver_command(
    spark: SparkSession,
    bronze: str,
    silver: str,
    datasets: Sequence[Dataset] = DATASETS,
    mode: WriteMode = "replace",
    open_folders: bool = False,
) -> DataFrame:
    """Build silver from all bronze data and refresh the gold views."""
    report_df = build_silver(spark, bronze, silver, mode, datasets, open_folders)
    GoldSchema(spark).publish(SilverLayer(spark, silver), datasets)
    return report_df


def resume_command(
    spark: SparkSession,
    bronze: str,
    silver: str,
    progress: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Resume an incomplete load from bronze, then publish the gold views."""
    gold = GoldSchema(spark)
    load_progress = LoadProgress(spark, progress)
    resume_load(
        bronze,
        SilverLayer(spark, silver),
        gold,
        load_progress,
        filter_served_datasets(datasets),
    )
    return build_progress_report(gold, load_progress, filter_served_datasets(datasets))


def release_command(
    spark: SparkSession,
    bronze: str,
    silver: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Rebuild an existing silver layer from bronze, and switch all gold views to it in one step."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    served_datasets = filter_served_datasets(datasets)
    return gold.describe(
        list(
            publish_release(
                lambda ds: ds.bronze_rows(spark, bronze), layer, gold, served_datasets
            )
        )
    )


def increment_command(spark: SparkSession, bronze: str, silver: str) -> DataFrame:
    """Append new bronze sales files to silver and publish the gold sales view."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    load_new_sales(bronze, layer)
    return gold.describe(gold.publish(layer, [SALES]))


def uploads_command(
    spark: SparkSession, files: str, silver: str, mode: WriteMode = "replace"
) -> DataFrame:
    """Load uploaded sales files into silver, mapping columns by each file's header."""
    skipped_count = load_uploads(
        read_upload_files(spark, files), SilverLayer(spark, silver), mode
    )
    return create_local_df(spark, [(skipped_count,)], "skipped_lines bigint")
