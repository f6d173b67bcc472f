"""Preview sample rows from each dataset during a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import (
    CALENDAR,
    CUSTOMERS,
    RETURNS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
)
from cupel.session import run_concurrently
from cupel.sources.tables import create_local_df

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def preview(
    spark: SparkSession, datasets: Mapping[str, DataFrame], row_count: int = 5
) -> DataFrame:
    """Return the first ``row_count`` rows found in each dataset as JSON, scanning only as many splits as needed."""

    def take_first_rows(name: str) -> list[tuple]:
        json_rows = (
            datasets[name]
            .select(F.to_json(F.struct("*"), _JSON_OPTIONS))
            .take(row_count)
        )
        return [(name, row_no, row[0]) for row_no, row in enumerate(json_rows, start=1)]

    rows = [
        row
        for dataset_rows in run_concurrently(spark, take_first_rows, datasets)
        for row in dataset_rows
    ]
    return create_local_df(spark, rows, "dataset string, row_no int, row_json string")


def dataset_preview(
    spark: SparkSession, data_dir: str, row_count: int = 5
) -> DataFrame:
    """Preview a few rows of the calendar, customers, subcategories, returns, territories and sales datasets."""
    datasets = (CALENDAR, CUSTOMERS, SUBCATEGORIES, RETURNS, TERRITORIES, SALES)
    dfs_by_name = dict(
        run_concurrently(
            spark,
            lambda dataset: (dataset.name, dataset.silver_rows(spark, data_dir)),
            datasets,
        )
    )
    dfs_by_name[CALENDAR.name] = dfs_by_name[CALENDAR.name].select("calendar_date")
    return preview(spark, dfs_by_name, row_count)
