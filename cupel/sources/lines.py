"""Read plain text files as lines with source file metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.running import BLOCK_COLUMN, OrderedBlocks
from cupel.sources import storage
from cupel.sources.scratch import materialize
from cupel.sources.tables import create_local_df, union_all

SCHEMA = "file_path string, modified_at timestamp, split_start bigint, text string, position bigint"

# SQL predicate matching the file extensions that Spark's text and CSV readers decompress.
HAS_COMPRESSED_EXTENSION = (
    r"_metadata.file_name RLIKE '(?i)[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"
)


def read_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read the lines of all files under ``patterns``, regardless of extension, splitting on line feeds only.

    Large files are read in splits. The result has the ``file_metadata_columns``, ``text``, and
    ``position``, which increases monotonically within a split.
    """
    matched_patterns = [
        pattern for pattern in patterns if storage.glob_paths(spark, pattern)
    ]
    if not matched_patterns:
        return create_local_df(spark, [], SCHEMA)

    def load_files(file_format: str) -> DataFrame:
        return spark.read.load(
            matched_patterns, file_format, lineSep="\n", recursiveFileLookup=True
        )

    plain_df = (
        load_files("text")
        .where(f"NOT {HAS_COMPRESSED_EXTENSION}")
        .select(*file_metadata_columns(), F.col("value").alias("text"))
    )
    # Only the binary reader, which loads whole files, won't try to decompress plain text with a compressed extension.
    lines = F.split(
        F.regexp_replace(F.col("content").cast("string"), r"\n\z", ""), "\n"
    )
    misnamed_df = load_files("binaryFile").where(HAS_COMPRESSED_EXTENSION)
    whole_file_dfs = [
        misnamed_df.select(*file_metadata_columns(), "content"),
        *_read_in_progress_files(spark, matched_patterns),
    ]
    exploded_df = (
        union_all(whole_file_dfs)
        .select("*", F.posexplode(lines).alias("position", "text"))
        .drop("content")
    )
    return with_positions(plain_df).unionByName(exploded_df)


def _read_in_progress_files(
    spark: SparkSession, patterns: Sequence[str]
) -> list[DataFrame]:
    """Read ``._COPYING_`` files, which DataFrame readers skip as in-progress copies made by the Hadoop shell."""
    in_progress_patterns = (
        storage.join(pattern, "[^_.]*._COPYING_") for pattern in patterns
    )
    paths = [
        path
        for pattern in in_progress_patterns
        for path in storage.glob_paths(spark, pattern)
    ]
    if not paths:
        return []
    files_rdd = spark.sparkContext.binaryFiles(",".join(map(storage.literal, paths)))
    files_df = files_rdd.toDF("file_path string, content binary")
    return [
        files_df.selectExpr(
            "*", "current_timestamp() AS modified_at", "0L AS split_start"
        )
    ]


def file_metadata_columns() -> list[Column]:
    """Return a file scan's ``file_path``, ``modified_at`` and ``split_start`` (the byte offset of the row's split)."""
    return [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


def with_positions(scan_df: DataFrame) -> DataFrame:
    """Add a ``position`` column. The lines must still be in read order."""
    return scan_df.withColumn("position", F.monotonically_increasing_id())


def in_file_order(lines_df: DataFrame) -> OrderedBlocks:
    """Prepare ``lines_df`` for per-file running aggregates, using each file's splits as the blocks.

    The lines are materialized because Spark may plan different splits on a re-read if executors are added or removed.
    """
    materialized_df = materialize(
        lines_df.withColumn(BLOCK_COLUMN, F.col("split_start")), "file-lines"
    )
    return OrderedBlocks(materialized_df, group_by=["file_path"], order_by=["position"])
