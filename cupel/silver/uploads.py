"""Consolidate store uploads into the silver layer, matching columns by name."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.bronze.upload_landing import bronze_land_uploads
from cupel.bronze.uploads import (
    classify_lines,
    get_field_by_name,
    read_upload_files,
    read_upload_lines,
    filter_record_lines,
    materialize_headers,
)
from cupel.datasets import ORDER_LINE_COLUMNS, SALES
from cupel.functions.numbers import parse_integer
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.scratch import scratch_folder
from cupel.sources.table_folders import WriteMode

log = logging.getLogger(__name__)

UPLOADED_SALES = "uploaded_sales"


def parse_uploaded_sales(classified_df: DataFrame) -> DataFrame:
    """Parse the record lines in ``classified_df`` into silver sales rows, keeping ``file_url`` and ``line_no``.

    Columns are resolved by name from each file's header. Missing columns and unparseable values become null.
    """
    raw_df = filter_record_lines(classified_df).select(
        "file_url",
        "line_no",
        *(get_field_by_name(name).alias(name) for name in ORDER_LINE_COLUMNS)
    )
    integer_columns = {
        name: parse_integer(F.col(name), data_type)
        for name, data_type in ORDER_LINE_COLUMNS.items()
        if data_type != "string"
    }
    return raw_df.withColumns(
        SALES.typed_columns(raw_df.drop("file_url")) | integer_columns
    ).withColumns(SALES.derive())


def load_uploads(
    lines_df: DataFrame, silver: SilverLayer, mode: WriteMode = "replace"
) -> int:
    """Write the uploaded records to silver and return the number of malformed lines skipped."""
    observation = Observation()
    skipped_count = F.count_if(~F.col("kind").isin("header", "record")).alias("skipped")
    classified_df = classify_lines(lines_df, materialize_headers(lines_df)).observe(
        observation, skipped_count
    )
    silver.folder(UPLOADED_SALES).write(parse_uploaded_sales(classified_df), mode)
    log.info(
        "silver %s (%s): %d lines skipped",
        UPLOADED_SALES,
        mode,
        observation.get["skipped"],
    )
    return observation.get["skipped"]


def uploads_to_silver(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Consolidate uploads with differing headers into typed sales rows, keeping the source line for lineage."""
    layer = SilverLayer(spark, silver)
    load_uploads(read_upload_lines(spark, data_dir), layer)
    return layer.folder(UPLOADED_SALES).read()


def landed_uploads_to_silver(
    spark: SparkSession,
    data_dir: str,
    bronze: str | None = None,
    silver: str | None = None,
    prefix: str = "Sales",
) -> DataFrame:
    """Land the uploads in bronze according to the manifest, then load the folders matching ``prefix*`` to silver.

    Each row records the bronze folder, file and line it was read from.
    """
    bronze = bronze or scratch_folder(spark, "bronze")
    layer = SilverLayer(spark, silver)
    bronze_land_uploads(spark, data_dir, bronze)
    load_uploads(
        read_upload_files(spark, storage.literal(storage.join(bronze, prefix)) + "*"),
        layer,
    )
    return (
        layer.folder(UPLOADED_SALES)
        .read()
        .withColumn("file_url", F.substring_index("file_url", "/", -2))
    )
