"""Commands for publishing gold views, running SQL queries and running named jobs."""

import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.datasets import DATASETS, Dataset
from cupel.errors import CupelError
from cupel.gold.analyst_sql import run_query
from cupel.gold.net_order_lines import publish_order_lines
from cupel.gold.views import GoldSchema
from cupel.jobs import JOBS
from cupel.silver.layer import SilverLayer
from cupel.silver.order_lines import ORDER_LINES, order_lines_folder


def publish_command(
    spark: SparkSession, silver: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Publish the gold views over the current silver data."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    views = gold.publish(layer, datasets)
    if order_lines_folder(layer).current():
        publish_order_lines(layer, gold)
        views.append(ORDER_LINES)
    return gold.describe(views)


def sql_command(
    spark: SparkSession,
    silver: str,
    statement: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Run a SQL query on the gold views. Missing views are published first; existing views are left unchanged."""
    layer = SilverLayer(spark, silver)
    gold = GoldSchema(spark)
    if unpublished_datasets := [
        ds
        for ds in datasets
        if not gold.has(ds.name) and layer.folder(ds.name).exists()
    ]:
        gold.publish(layer, unpublished_datasets)
    if not gold.has(ORDER_LINES) and order_lines_folder(layer).current():
        publish_order_lines(layer, gold)
    return run_query(spark, statement)


def run_command(
    spark: SparkSession, job: str, data_dir: str, option: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Run a report, audit, model or load job on the source data.

    Data written by the job is retained only if an option such as silver=... or model_dir=... sets its location.
    """
    parameters = dict(list(inspect.signature(JOBS[job]).parameters.items())[2:])
    if unknown_options := [name for name, _ in option if name not in parameters]:
        raise CupelError(
            f"{job} has no option {unknown_options[0]}; it takes: {', '.join(parameters) or 'none'}"
        )
    job_kwargs = {
        name: int(value) if parameters[name].annotation is int else value
        for name, value in option
    }
    return JOBS[job](spark, data_dir, **job_kwargs)
