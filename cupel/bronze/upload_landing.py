"""Land store uploads in bronze byte for byte, driven by a manifest of any size."""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.bronze.scans import summarize_folders
from cupel.bronze.uploads import read_upload_lines, read_upload_manifest
from cupel.sources import storage
from cupel.sources.manifest import FILE, FOLDER, SOURCE, judge_entries
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.task_files import TaskFolder

log = logging.getLogger(__name__)

LINES_PER_CHUNK = 1024

_MANIFEST_ENTRY_COLUMNS = (FOLDER, FILE, SOURCE)
_RECEIPT_SCHEMA = f"{FOLDER} string, {FILE} string, {SOURCE} string, line_count bigint, byte_count bigint, content_sha256 string"


class UploadLandingResult(NamedTuple):
    """Receipts for the landed files, and the skipped manifest entries with their validation results."""

    receipts: DataFrame
    skipped: DataFrame


def land_uploads(
    manifest_df: DataFrame, lines_df: DataFrame, bronze: str
) -> UploadLandingResult:
    """Write the file for each valid manifest entry to ``bronze/<folder>/<file>``.

    Lines are sorted and concatenated into chunks in parallel across the cluster. Each file's writer
    task only streams out the chunks, then reads the file back to build its receipt. Validation results
    and receipts are stored in hidden folders under ``bronze``.
    """
    spark = lines_df.sparkSession
    validation_df = _materialize_manifest_validation(
        manifest_df, lines_df, SnapshotFolder(spark, storage.join(bronze, "_verdicts"))
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    chunks_df = lines_df.groupBy(
        F.col("file_url").alias(SOURCE),
        F.expr(f"line_no DIV {LINES_PER_CHUNK}").alias("piece_no"),
    ).agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
        .cast("binary")
        .alias("piece")
    )
    write_results_df = (
        chunks_df.join(
            validation_df.where("verdict = 'ok'").select(*_MANIFEST_ENTRY_COLUMNS),
            SOURCE,
        )
        .repartition(FOLDER, FILE)
        .sortWithinPartitions(FOLDER, FILE, "piece_no")
        .mapInArrow(
            partial(_write_files, storage.qualify_path(spark, bronze)), _RECEIPT_SCHEMA
        )
    )
    receipts_df = SnapshotFolder(spark, storage.join(bronze, "_receipts")).replace(
        write_results_df
    )
    return UploadLandingResult(receipts_df, validation_df.where("verdict != 'ok'"))


def _materialize_manifest_validation(
    manifest_df: DataFrame, lines_df: DataFrame, folder: SnapshotFolder
) -> DataFrame:
    metrics = Observation()
    skipped_count = F.count_if(F.col("verdict") != "ok").alias("skipped")
    validation_df = folder.replace(
        judge_entries(manifest_df, lines_df.select("file_url")).observe(
            metrics, skipped_count
        )
    )
    log.info(
        "%d manifest entries are skipped; their verdicts are in %s",
        metrics.get["skipped"],
        folder.current(),
    )
    return validation_df


def _write_files(
    bronze: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    target = TaskFolder(bronze)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for (folder, file, source), file_chunks in groupby(
        chunks, itemgetter(*_MANIFEST_ENTRY_COLUMNS)
    ):
        target.write(folder, file, map(itemgetter("piece"), file_chunks))
        receipt = {
            FOLDER: folder,
            FILE: file,
            SOURCE: source,
            **target.measure(folder, file)._asdict(),
        }
        yield pa.RecordBatch.from_pylist([receipt])


def bronze_land_uploads(
    spark: SparkSession, data_dir: str, bronze: str | None = None
) -> DataFrame:
    """Land the uploads in ``data_dir`` and return each landed file's line count, size and SHA-256."""
    manifest_df = read_upload_manifest(spark, data_dir)
    lines_df = read_upload_lines(spark, data_dir)
    return land_uploads(
        manifest_df, lines_df, bronze or scratch_folder(spark, "bronze")
    ).receipts


def bronze_folder_pattern_scan(
    spark: SparkSession, data_dir: str, bronze: str | None = None, prefix: str = "Sales"
) -> DataFrame:
    """Land the uploads in ``data_dir`` and summarize the folders matching the glob ``prefix*``."""
    bronze = bronze or scratch_folder(spark, "bronze")
    bronze_land_uploads(spark, data_dir, bronze)
    return summarize_folders(spark, bronze, prefix)
