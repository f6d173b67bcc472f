"""The streaming ingestion command and its supported feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.datasets import PRODUCTS, RETURNS, SALES, TERRITORIES
from cupel.gold.views import GoldSchema
from cupel.silver.customers import UPDATES_SCHEMA
from cupel.silver.layer import SilverLayer
from cupel.sources.tables import create_local_df
from cupel.streaming.customers import stream_customer_changes
from cupel.streaming.files import bronze_stream, parquet_stream
from cupel.streaming.returns import stream_return_pairs
from cupel.streaming.sales import (
    stream_daily_revenue,
    stream_distinct_lines,
    stream_to_silver,
)
from cupel.streaming.uploads import stream_upload_files


def stream_command(
    spark: SparkSession, feed: str, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Ingest the files that have arrived since the last run, or keep polling for new files.

    The inbox holds Parquet updates for 'customers' and CSV files for 'uploads'. For the other feeds
    it is the bronze location. The target for 'sales' and 'customers' is the silver location.
    """
    query = STREAMS[feed](spark, inbox, target, every)
    query.awaitTermination()
    batches = [
        (progress.batchId, progress.batchDuration)
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    return create_local_df(spark, batches, "batch_no bigint, milliseconds bigint")


def _start_sales_stream(
    spark: SparkSession, bronze: str, silver: str, every: str | None
) -> StreamingQuery:
    return stream_to_silver(
        bronze_stream(spark, bronze, SALES),
        SilverLayer(spark, silver),
        every,
        GoldSchema(spark),
    )


def _start_distinct_lines_stream(
    spark: SparkSession, bronze: str, target: str, every: str | None
) -> StreamingQuery:
    return stream_distinct_lines(bronze_stream(spark, bronze, SALES), target, every)


def _start_revenue_stream(
    spark: SparkSession, bronze: str, target: str, every: str | None
) -> StreamingQuery:
    products_df = PRODUCTS.bronze_rows(spark, bronze)
    territories_df = TERRITORIES.bronze_rows(spark, bronze)
    return stream_daily_revenue(
        bronze_stream(spark, bronze, SALES), products_df, territories_df, target, every
    )


def _start_returns_stream(
    spark: SparkSession, bronze: str, target: str, every: str | None
) -> StreamingQuery:
    returns_df = bronze_stream(spark, bronze, RETURNS)
    sales_df = bronze_stream(spark, bronze, SALES)
    return stream_return_pairs(returns_df, sales_df, target, every)


def _start_customers_stream(
    spark: SparkSession, inbox: str, silver: str, every: str | None
) -> StreamingQuery:
    return stream_customer_changes(
        parquet_stream(spark, inbox, UPDATES_SCHEMA), SilverLayer(spark, silver), every
    )


STREAMS: dict[str, Callable[[SparkSession, str, str, str | None], StreamingQuery]] = {
    "sales": _start_sales_stream,
    "distinct-lines": _start_distinct_lines_stream,
    "revenue": _start_revenue_stream,
    "returns": _start_returns_stream,
    "customers": _start_customers_stream,
    "uploads": stream_upload_files,
}
