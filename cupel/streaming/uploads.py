"""Streaming ingestion of files uploaded by stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.bronze import uploads
from cupel.bronze.uploads import (
    to_upload_lines,
    classify_lines,
    is_sales_file,
    filter_rejected_lines,
    materialize_headers,
)
from cupel.operators.lookup import keep_matching
from cupel.session import run_concurrently
from cupel.silver.uploads import parse_uploaded_sales
from cupel.sources import storage
from cupel.sources.batches import BatchFolder
from cupel.sources.scratch import materialize, scratch_folder
from cupel.sources.tables import table_path
from cupel.streaming.files import (
    BATCH_BYTES,
    FileStream,
    for_each_batch,
    parquet_stream,
    text_stream,
)

ACCEPTED = "uploaded_sales"
QUARANTINE = "quarantine"
RECEIPTS = "receipts"

RECEIPT_SCHEMA = (
    "file_url string, accepted_lines bigint, rejected_lines bigint, status string"
)


def stream_uploads(
    line_stream: FileStream, target: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines as silver sales, quarantine invalid lines and write a receipt per file, all under ``target``.

    Files must arrive complete, so that all lines of a file are in the same micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch_df, batch_id, target)

    return for_each_batch([line_stream], process_batch, target, every)


def stream_upload_files(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the CSV files that stores upload under ``inbox``, with the same outputs as ``stream_uploads``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _ingest_batch(to_upload_lines(batch_df), batch_id, target)

    return for_each_batch([text_stream(spark, inbox)], process_batch, target, every)


def _ingest_batch(lines_df: DataFrame, batch_id: int, target: str) -> None:
    def write_output(name: str, df: DataFrame) -> DataFrame:
        return BatchFolder(lines_df.sparkSession, storage.join(target, name)).write(
            batch_id, df
        )

    headers_df = materialize_headers(lines_df)
    classified_df = classify_lines(lines_df, headers_df)
    outputs = {
        ACCEPTED: parse_uploaded_sales(classified_df),
        QUARANTINE: filter_rejected_lines(classified_df),
    }
    _, rejected_df = run_concurrently(
        lines_df.sparkSession, lambda name: write_output(name, outputs[name]), outputs
    )
    # Write receipts last, so that a receipt guarantees its file was fully ingested.
    write_output(RECEIPTS, build_file_receipts(headers_df, rejected_df))


def build_file_receipts(headers_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return each file's accepted and rejected line counts and its status: 'refused', 'partial' or 'complete'."""
    rejected_count = F.zeroifnull("count")
    status = (
        F.when(~is_sales_file(), "refused")
        .when(rejected_count > 0, "partial")
        .otherwise("complete")
    )
    return headers_df.join(
        rejected_df.groupBy("file_url").count(), "file_url", "left"
    ).select(
        "file_url",
        (F.col("line_count") - is_sales_file().cast("int") - rejected_count).alias(
            "accepted_lines"
        ),
        rejected_count.alias("rejected_lines"),
        status.alias("status"),
    )


def read_receipts(spark: SparkSession, target: str) -> DataFrame:
    """Read the receipts written by ``stream_uploads``."""
    return BatchFolder(spark, storage.join(target, RECEIPTS)).read(RECEIPT_SCHEMA)


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the uploads received since the last run into ``target`` and return all receipts so far.

    An upload's lines can be spread across the table's files. The first batch to see any of them ingests them all.
    """
    target = target or scratch_folder(spark, "upload-intake")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipts = BatchFolder(
            batch_df.sparkSession, storage.join(target, RECEIPTS)
        ).read_before(batch_id, RECEIPT_SCHEMA)
        new_urls = materialize(
            batch_df.select("file_url").distinct().join(receipts, "file_url", "anti"),
            "new-uploads",
        )
        all_lines = uploads.read_upload_lines(batch_df.sparkSession, data_dir)
        _ingest_batch(keep_matching(all_lines, new_urls, "file_url"), batch_id, target)

    line_stream = parquet_stream(
        spark, table_path(data_dir, uploads.TABLE), uploads.SCHEMA, batch_bytes
    )
    for_each_batch([line_stream], process_batch, target).awaitTermination()
    return read_receipts(spark, target)
