"""Daily incremental load: cost scales with newly exported data, and gold matches the result of a full load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.bronze.remote import WebHost
from cupel.datasets import DATASETS, SALES, Dataset, filter_served_datasets
from cupel.functions.numbers import total
from cupel.gold.net_order_lines import publish_order_lines
from cupel.gold.views import GoldSchema
from cupel.plans.full_load import land_sources, landed_paths
from cupel.session import run_concurrently
from cupel.silver.incremental import read_unloaded_rows, was_loaded_from
from cupel.silver.layer import SilverLayer
from cupel.silver.order_lines import (
    ORDER_LINES,
    SalesBatch,
    merge_new_files,
    stage_batch,
    list_unmerged_files,
)
from cupel.sources import storage
from cupel.sources.csv_files import csv_errors_explained, list_csv_files
from cupel.sources.table_folders import Commit
from cupel.sources.tables import create_local_df, union_all

REPORT_SCHEMA = "view_name string, row_count bigint, units bigint"

_QUANTITY_COLUMNS = ("order_quantity", "return_quantity")


def daily_load(
    spark: SparkSession,
    source: str | WebHost,
    bronze: str,
    silver: str,
    *,
    manifest: str | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    open_folders: bool = False,
    gold_schema: str = "gold",
) -> DataFrame:
    """Land the listed exports, update silver and the gold views, and return row and unit counts per view.

    Datasets with ``grows`` set have only their missing records appended, and new sales are also merged into
    the ``order_lines`` view. Other datasets are replaced when they change, as is any dataset with a rewritten
    or deleted export. New data is detected from the state of silver, so an interrupted run is safe to rerun.
    """
    landings = land_sources(spark, source, bronze, manifest)
    silver_layer, gold = SilverLayer(spark, silver, open_folders), GoldSchema(
        spark, gold_schema
    )
    served_datasets = filter_served_datasets(datasets)
    new_sales: SalesBatch | None = None

    def list_source_files(dataset: Dataset) -> list[str]:
        return list_csv_files(
            spark, [storage.literal(path) for path in landed_paths(dataset, landings)]
        )

    def prepare_load(dataset: Dataset) -> Commit | None:
        files, folder, files_read = (
            list_source_files(dataset),
            silver_layer.folder(dataset.name),
            [],
        )

        def read_files(paths: list[str]) -> DataFrame:
            nonlocal new_sales
            files_read.extend(paths)
            df = dataset.file_rows(spark, paths)
            if (
                dataset != SALES
                or not paths
                or paths != list_unmerged_files(files, silver_layer)
            ):
                return df
            # The order lines merge needs the same files, so stage them to avoid parsing twice.
            new_sales = stage_batch(df, silver_layer)
            return new_sales.rows

        if folder.exists() and was_loaded_from(
            files, loaded_sources := folder.sources().collect()
        ):
            if (
                new_rows_df := read_unloaded_rows(
                    dataset, files, silver_layer, read_files, loaded_sources
                )
            ) is None:
                return None
            if dataset.grows:
                return silver_layer.prepare(
                    dataset, new_rows_df, "append", sources=files_read
                )[1]
        return silver_layer.prepare(
            dataset, read_files(files), "replace", sources=files
        )[1]

    with csv_errors_explained():
        for commit in filter(
            None, run_concurrently(spark, prepare_load, served_datasets)
        ):
            commit()
        views = gold.publish(silver_layer, served_datasets)
        if SALES in served_datasets:
            merge_new_files(list_source_files(SALES), silver_layer, new_sales)
            publish_order_lines(silver_layer, gold)
            views.append(ORDER_LINES)
    view_totals = run_concurrently(
        spark, lambda view: _compute_view_totals(view, gold.read(view)), views
    )
    return create_local_df(spark, union_all(view_totals).collect(), REPORT_SCHEMA)


def _compute_view_totals(view: str, df: DataFrame) -> DataFrame:
    units = next(
        (total(name) for name in _QUANTITY_COLUMNS if name in df.columns),
        F.lit(None).cast("bigint"),
    )
    return df.agg(
        F.lit(view).alias("view_name"),
        F.count("*").alias("row_count"),
        units.alias("units"),
    )
