"""Streaming jobs that consume sales rows in the source schema.

Rows can arrive months late and must still be counted, so a watermark could never safely evict state. These jobs
use their Parquet output as state instead, and each micro-batch reads only the part it needs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.datasets import PRODUCTS, SALES, TERRITORIES
from cupel.facts import filter_valid_dates, aggregate_revenue, with_geography
from cupel.functions.dates import is_in_unix_days
from cupel.gold.views import GoldSchema
from cupel.operators.lookup import can_broadcast
from cupel.silver.incremental import check_no_rewritten_exports, read_unloaded_rows
from cupel.silver.layer import SilverLayer
from cupel.sources.batches import BatchFolder
from cupel.sources.scratch import materialize_with_metrics, scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import create_local_df
from cupel.streaming.files import (
    FileStream,
    for_each_batch,
    for_each_file_batch,
    source_stream,
)

# Metadata columns that describe when and how a row was delivered rather than the sale itself.
DELIVERY_COLUMNS = ("file_year", "exported_at")

DAILY_REVENUE_VIEW = "daily_country_revenue"

# Revenue is stored as a decimal so that rounding errors don't accumulate across batches.
DAILY_TOTALS_SCHEMA = "order_date date, country string, line_count bigint, units bigint, revenue decimal(38,2)"


def stream_to_silver(
    sales: FileStream,
    silver: SilverLayer,
    every: str | None = None,
    gold: GoldSchema | None = None,
) -> StreamingQuery:
    """Append incoming rows to the silver sales table exactly once, and publish the table to ``gold`` if provided.

    Files that have already been loaded are skipped.
    """

    def load_batch(
        _spark: SparkSession, files: list[list[str]], _batch_id: int
    ) -> None:
        check_no_rewritten_exports(SALES, files[0], silver)
        if (
            new_df := read_unloaded_rows(
                SALES, files[0], silver, partial(sales.read, silver.spark)
            )
        ) is not None:
            silver.load(SALES, new_df, "append")
        if gold:
            gold.publish(silver, [SALES])

    return for_each_file_batch(
        [sales], load_batch, silver.folder(SALES.name).root, every
    )


def stream_distinct_lines(
    sales: FileStream, target: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate silver rows across batches and append them to ``target``. A corrected line counts as a new row."""

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = BatchFolder(batch_df.sparkSession, target)
        incoming_df = _to_silver_without_metadata(batch_df).distinct()
        if batch_id > 0:
            folder.compact(batch_id, incoming_df.schema, ["order_date"])
            incoming_df = _unseen(
                incoming_df, folder.read_before(batch_id, incoming_df.schema)
            )
        folder.write(batch_id, incoming_df.sortWithinPartitions("order_date"))

    return for_each_batch([sales], deduplicate_batch, target, every)


def _unseen(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``.

    A small batch is broadcast to avoid shuffling the existing rows.
    """
    incoming_df, metrics = materialize_with_metrics(
        incoming_df, "arrived", days=F.collect_set(F.unix_date("order_date"))
    )
    # Duplicates share an order date and the stored files are sorted by it, so this filter enables data skipping.
    seen_df = existing_df.where(
        F.col("order_date").isNull() | is_in_unix_days("order_date", metrics["days"])
    )
    return incoming_df.subtract(
        seen_df.intersect(F.broadcast(incoming_df))
        if can_broadcast(incoming_df)
        else seen_df
    )


def read_distinct_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated rows written by ``stream_distinct_lines``."""
    return BatchFolder(spark, target).read(
        _to_silver_without_metadata(SALES.no_rows(spark)).schema
    )


def _to_silver_without_metadata(sales_df: DataFrame) -> DataFrame:
    return SALES.to_silver(sales_df).drop(*DELIVERY_COLUMNS)


def stream_daily_revenue(
    sales: FileStream,
    products: DataFrame,
    territories: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain line count, units and revenue by order date and country at ``target``, and expose them as a gold view.

    The totals are committed together with the batch progress, so a replayed batch is not double-counted.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        table = SnapshotFolder(batch_df.sparkSession, target)
        if table.progress() <= batch_id:
            batch_totals = with_geography(
                aggregate_revenue(
                    filter_valid_dates(batch_df),
                    products,
                    ["order_date", "territory_key"],
                ),
                territories,
            )
            table.replace(
                _aggregate_daily_totals(batch_totals, table), progress=batch_id + 1
            )
        GoldSchema(batch_df.sparkSession).serve_folder(
            DAILY_REVENUE_VIEW, table.current()
        )

    return for_each_batch([sales], update_totals, target, every)


def _aggregate_daily_totals(
    batch_totals: DataFrame, table: SnapshotFolder
) -> DataFrame:
    totals = batch_totals.select(
        "order_date", "country", "line_count", "units", "revenue"
    )
    if table.exists():
        totals = totals.union(table.read(DAILY_TOTALS_SCHEMA))
    return totals.groupBy("order_date", "country").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Read the totals written by ``stream_daily_revenue``."""
    table = SnapshotFolder(spark, target)
    totals = (
        table.read(DAILY_TOTALS_SCHEMA)
        if table.exists()
        else create_local_df(spark, [], DAILY_TOTALS_SCHEMA)
    )
    return totals.withColumn("revenue", F.col("revenue").cast("double"))


def stream_sales_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the sales received since the last run into ``target`` and return all distinct lines so far."""
    target = target or scratch_folder(spark, "distinct-lines")
    stream_distinct_lines(
        source_stream(spark, data_dir, SALES), target
    ).awaitTermination()
    return read_distinct_lines(spark, target)


def stream_daily_country_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the sales received since the last run to the totals at ``target`` and return daily revenue by country."""
    target = target or scratch_folder(spark, "daily-revenue")
    products = PRODUCTS.source_rows(spark, data_dir)
    territories = TERRITORIES.source_rows(spark, data_dir)
    stream_daily_revenue(
        source_stream(spark, data_dir, SALES), products, territories, target
    ).awaitTermination()
    return read_daily_revenue(spark, target)
