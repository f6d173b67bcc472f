"""Streaming upserts from the customer change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.silver.customer_history import TRACKED_COLUMNS
from cupel.silver.customers import (
    KEY,
    UPDATES_SCHEMA,
    UPDATES_TABLE,
    latest_changes_table,
    record_changes,
)
from cupel.silver.layer import SilverLayer
from cupel.sources.tables import table_path
from cupel.streaming.files import FileStream, for_each_batch, parquet_stream


def stream_customer_changes(
    updates: FileStream, silver: SilverLayer, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest update into silver. A late-arriving older update never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record_changes(batch_df, silver)

    return for_each_batch(
        [updates], upsert_batch, latest_changes_table(silver).folder.root, every
    )


def read_customer_states(silver: SilverLayer) -> DataFrame:
    """Read the latest tracked values of each changed customer. Closed accounts have a row with those values null."""
    return (
        latest_changes_table(silver)
        .read()
        .select(KEY, "update_id", "changed_at", "is_deleted", *TRACKED_COLUMNS)
    )


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Upsert the updates received since the last run into ``silver`` and return each changed customer's state."""
    silver_layer = SilverLayer(spark, silver)
    updates = parquet_stream(spark, table_path(data_dir, UPDATES_TABLE), UPDATES_SCHEMA)
    stream_customer_changes(updates, silver_layer).awaitTermination()
    return read_customer_states(silver_layer)
