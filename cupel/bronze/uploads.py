"""Read store uploads, which are kept as raw lines with a separate header per file.

``lines_df`` always has the columns ``file_url``, ``line_no``, ``line_text`` and ``uploaded_at``. Headers
are joined to the lines without repartitioning by file, so a very large file never ends up in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.csv_records import (
    split_record,
    unquote,
    strip_byte_order_mark,
    strip_carriage_return,
)
from cupel.functions.evaluation import prevent_inlining
from cupel.functions.text import ascii_lower, empty_to_null
from cupel.operators.lookup import lookup_join
from cupel.sources import manifest
from cupel.sources.lines import in_file_order, read_lines
from cupel.sources.scratch import materialize
from cupel.sources.tables import coalesce_for_write, read_table

TABLE = "upload_lines"
SCHEMA = "file_url string, line_no bigint, line_text string, uploaded_at timestamp_ntz"

# A file is only treated as a sales file if its header contains this column.
REQUIRED_COLUMN = "order_number"


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``upload_lines`` table from ``data_dir``."""
    return read_table(spark, data_dir, TABLE, SCHEMA)


def read_upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``upload_manifest`` table, which lists the files to copy, from ``data_dir``."""
    return read_table(spark, data_dir, "upload_manifest", manifest.SCHEMA)


def read_upload_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all text files under the glob ``pattern`` as upload lines."""
    return to_upload_lines(read_lines(spark, [pattern]))


def to_upload_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Convert ``read_lines`` output to upload lines, materialized because every job reads them more than once.

    Lines are numbered from 1 and lose any trailing carriage return. ``uploaded_at`` is the file's UTC mtime.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    numbered_df = in_file_order(raw_lines_df).numbered("line_no").rows
    lines_df = numbered_df.select(
        F.col("file_path").alias("file_url"),
        "line_no",
        strip_carriage_return(F.col("text")).alias("line_text"),
        F.timestamp_add("MILLISECOND", F.unix_millis("modified_at"), epoch).alias(
            "uploaded_at"
        ),
    )
    return materialize(lines_df, "upload-lines")


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line as its header and return one row per file.

    ``header`` is the first line without any byte order mark, and ``header_line_no`` is its line number.
    ``written_names`` holds the unquoted fields and ``names`` their lowercase forms; both are empty if the
    header is empty or has malformed quoting. ``line_count`` and ``arrived_at`` are file-level aggregates.
    """
    files_df = lines_df.groupBy("file_url").agg(
        F.min("line_no").alias("header_line_no"),
        strip_byte_order_mark(F.min_by("line_text", "line_no")).alias("header"),
        F.count("*").alias("line_count"),
        F.min("uploaded_at").alias("arrived_at"),
    )
    fields = F.coalesce(split_record(empty_to_null(F.col("header"))), F.array())
    return files_df.withColumn(
        "written_names", F.transform(fields, unquote)
    ).withColumn("names", F.transform("written_names", ascii_lower))


def materialize_headers(lines_df: DataFrame) -> DataFrame:
    """Materialize the output of ``read_headers`` for jobs that join the headers back to the lines."""
    return materialize(read_headers(lines_df), "upload-headers")


def is_sales_file() -> Column:
    """Return a predicate that is true if the file's header contains ``REQUIRED_COLUMN``."""
    return F.array_contains("names", REQUIRED_COLUMN)


def classify_lines(
    lines_df: DataFrame, headers_df: DataFrame, usable_header: Column | None = None
) -> DataFrame:
    """Join each line to its file's row in ``headers_df``, and add its ``fields`` (still quoted) and ``kind``.

    If a file fails ``usable_header`` (default: ``is_sales_file()``), all its lines are 'no_header'.
    Other lines get the first matching kind: 'header', 'empty', 'repeated_header', 'broken_quoting',
    'field_count' or 'record'. Lines are classified independently, so one never affects the next.
    """
    usable_header = is_sales_file() if usable_header is None else usable_header
    text = F.col("line_text")
    kind = (
        F.when(~usable_header, "no_header")
        .when(F.col("line_no") == F.col("header_line_no"), "header")
        .when(text == "", "empty")
        .when(text == F.col("header"), "repeated_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.size("names"), "field_count")
        .otherwise("record")
    )
    fields = prevent_inlining(split_record(text))
    return (
        lookup_join(lines_df, headers_df, "file_url")
        .withColumn("fields", fields)
        .withColumn("kind", kind)
    )


def filter_record_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines classified as records."""
    return classified_df.where("kind = 'record'")


def filter_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the file URL, line number, text and ``reason`` for lines that are neither headers nor records."""
    rejected_df = classified_df.where("kind NOT IN ('header', 'record')")
    return coalesce_for_write(
        rejected_df.select(
            "file_url", "line_no", "line_text", F.col("kind").alias("reason")
        )
    )


def get_field_by_name(name: str) -> Column:
    """Return a record's value for the first header column called ``name``, or null if there is no such column."""
    return unquote(F.get("fields", F.array_position("names", name).cast("int") - 1))
