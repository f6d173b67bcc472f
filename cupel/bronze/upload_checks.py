"""Checks to run on uploaded files before they are consolidated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.bronze.uploads import (
    classify_lines,
    read_headers,
    read_upload_lines,
    filter_record_lines,
    filter_rejected_lines,
    materialize_headers,
)
from cupel.datasets import ORDER_LINE_COLUMNS
from cupel.functions.csv_records import unquote
from cupel.functions.dates import read_date
from cupel.functions.numbers import DECIMAL_PATTERN, parse_integer
from cupel.operators.lookup import keep_matching, lookup_join
from cupel.operators.running import OrderedBlocks
from cupel.sources.scratch import materialize, scratch_folder
from cupel.sources.snapshots import SnapshotFolder

# Ordered narrowest to widest. Numeric types widen to later numeric types; dates and numbers are incompatible.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")
_INT, _BIGINT, _DOUBLE, _DATE, _STRING = range(len(INFERRED_TYPES))


def check_headers(
    lines_df: DataFrame, expected_columns: Sequence[str] = tuple(ORDER_LINE_COLUMNS)
) -> DataFrame:
    """Validate each file's header against ``expected_columns``, ignoring case and quoting.

    Unless the ``verdict`` is 'ok', combining files by column position misaligns or drops values. The
    other verdicts, in order of precedence, are 'no_header', 'duplicate', 'missing', 'extra' and 'reordered'.
    """
    actual_names = F.col("names")
    expected_names = F.lit(list(expected_columns))
    missing = F.array_except(expected_names, actual_names)
    extra = F.filter(actual_names, lambda name: ~name.isin(*expected_columns))
    verdict = (
        F.when(F.size(missing) == len(expected_columns), "no_header")
        .when(
            F.size(F.array_distinct(actual_names)) < F.size(actual_names), "duplicate"
        )
        .when(F.size(missing) > 0, "missing")
        .when(F.size(extra) > 0, "extra")
        .when(actual_names != expected_names, "reordered")
        .otherwise("ok")
    )
    return read_headers(lines_df).select(
        "file_url",
        verdict.alias("verdict"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        (F.col("line_count") - 1).alias("data_lines"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type in ``INFERRED_TYPES`` that fits all non-empty values, per file and column."""
    headers_df = materialize_headers(lines_df)
    records_df = filter_record_lines(
        classify_lines(lines_df, headers_df, usable_header=F.size("names") > 0)
    )
    values_df = records_df.select(
        "file_url", F.posexplode("fields").alias("index", "field")
    ).where(~F.col("field").isin("", '""'))
    typed_df = values_df.withColumn("value", unquote(F.col("field"))).withColumn(
        "type", _infer_narrowest_type(F.col("value"))
    )
    type_stats_df = typed_df.groupBy("file_url", "index").agg(
        F.count("*").alias("filled"),
        F.min("type").alias("narrowest"),
        F.max("type").alias("widest"),
    )

    columns_df = headers_df.select(
        "file_url", F.posexplode("written_names").alias("index", "column_name")
    )
    types_compatible = (F.col("widest") <= _DOUBLE) | (
        F.col("narrowest") == F.col("widest")
    )
    common_type = F.when(types_compatible, F.col("widest")).otherwise(_STRING)
    return columns_df.join(type_stats_df, ["file_url", "index"], "left").select(
        "file_url",
        (F.col("index") + 1).alias("column_position"),
        "column_name",
        F.zeroifnull("filled").alias("filled_count"),
        F.get(F.lit(list(INFERRED_TYPES)), common_type).alias("inferred_type"),
    )


def _infer_narrowest_type(value: Column) -> Column:
    # A 64-bit integer fits in 32 bits if its upper 33 bits are all equal.
    fits_int = F.shiftright(parse_integer(value, "bigint"), 31).isin(0, -1)
    numeric = F.when(fits_int, _INT).when(~fits_int, _BIGINT).otherwise(_DOUBLE)
    return (
        F.when(value.rlike(DECIMAL_PATTERN), numeric)
        .when(read_date(value).isNotNull(), _DATE)
        .otherwise(_STRING)
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Match each file to the earliest upload with the same lines in the same order.

    An order-independent fingerprint finds candidates without shuffling the lines. Only files that share
    a fingerprint are sorted to compute a SHA-256-based digest. Single-line files are never duplicates.
    """
    line_hash = F.xxhash64("line_text").cast("decimal(20,0)")
    file_stats_df = lines_df.groupBy("file_url").agg(
        F.count("*").alias("line_count"),
        F.min("uploaded_at").alias("arrived_at"),
        F.xxhash64(F.count("*"), F.sum(line_hash)).alias("fingerprint"),
    )
    files_df = materialize(file_stats_df, "upload-files")
    collisions_df = (
        files_df.where("line_count > 1")
        .groupBy("fingerprint")
        .count()
        .where("count > 1")
    )
    candidates_df = materialize(
        keep_matching(files_df, collisions_df, "fingerprint").select("file_url"),
        "suspect-files",
    )

    digests_df = materialize(
        _compute_content_digests(keep_matching(lines_df, candidates_df, "file_url")),
        "upload-digests",
    )
    earliest_url = F.min_by("file_url", F.struct("arrived_at", "file_url"))
    originals_df = lookup_join(
        digests_df,
        digests_df.groupBy("digest").agg(earliest_url.alias("original_url")),
        "digest",
    )
    original_url = F.coalesce("original_url", "file_url")
    return files_df.join(
        originals_df.select("file_url", "original_url"), "file_url", "left"
    ).select(
        "file_url",
        "line_count",
        "arrived_at",
        original_url.alias("original_url"),
        (original_url != F.col("file_url")).alias("is_duplicate"),
    )


def _compute_content_digests(lines_df: DataFrame) -> DataFrame:
    """Hash each line with its position and sum the hashes per file, so tasks can aggregate in any order."""
    numbered_df = (
        OrderedBlocks.split(lines_df, ["file_url"], ["line_no"]).numbered("place").rows
    )
    hashed_df = numbered_df.withColumn(
        "hash", F.sha2(F.concat_ws(":", "place", "line_text"), 256)
    )
    hash_words = [
        F.conv(F.substring("hash", start, 16), 16, 10).cast("decimal(20,0)")
        for start in range(1, 65, 16)
    ]
    return hashed_df.groupBy("file_url").agg(
        F.concat_ws(":", *map(F.sum, hash_words)).alias("digest"),
        F.min("uploaded_at").alias("arrived_at"),
    )


def quarantine_malformed_lines(
    lines_df: DataFrame, quarantine: SnapshotFolder
) -> DataFrame:
    """Quarantine lines that can't be parsed into their file's columns, and return the stored rows."""
    return quarantine.replace(
        filter_rejected_lines(classify_lines(lines_df, materialize_headers(lines_df)))
    )


def bronze_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the uploads whose header would swap, drop or add columns in a consolidated read."""
    return check_headers(read_upload_lines(spark, data_dir))


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column names and types from its header and all its values."""
    return infer_column_types(read_upload_lines(spark, data_dir))


def uploads_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under different names, which an append would load twice."""
    return find_duplicate_files(read_upload_lines(spark, data_dir))


def uploads_malformed_lines(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine malformed upload lines with their file URL, line number, text and rejection reason."""
    folder = SnapshotFolder(spark, quarantine or scratch_folder(spark, "quarantine"))
    return quarantine_malformed_lines(read_upload_lines(spark, data_dir), folder)
