"""Streaming file sources and micro-batch helpers.

Spark's file source assigns each CSV file to a single task, regardless of size. These streams therefore carry
only file paths, and each micro-batch reads its files with the same readers as a batch load.

Every job accepts ``every``, a trigger interval such as '1 minute'. If it is omitted, the job processes all
available files and stops, which suits scheduled runs. In both modes the job resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.datasets import Dataset
from cupel.sources import storage
from cupel.sources.lines import read_lines
from cupel.sources.scratch import disposable_scratch
from cupel.sources.tables import read_parquet_files, table_path, union_all

# Process a backlog in micro-batches of about this size, without splitting files across batches,
# so that a failure loses only one batch of work rather than the whole run.
BATCH_BYTES = 256 << 30

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileStream(NamedTuple):
    """A stream of new file paths (column ``path``), with a ``read`` function that loads any number of those files."""

    files: DataFrame
    read: Callable[[SparkSession, Sequence[str]], DataFrame]


def source_stream(spark: SparkSession, data_dir: str, dataset: Dataset) -> FileStream:
    """Stream ``Dataset.source_rows`` from the dataset's Parquet table, falling back to its bronze folders."""
    if storage.exists(spark, table_path(data_dir, dataset.table)):
        return parquet_stream(
            spark, table_path(data_dir, dataset.table), dataset.schema
        )
    return bronze_stream(spark, data_dir, dataset)


def bronze_stream(spark: SparkSession, bronze_dir: str, dataset: Dataset) -> FileStream:
    """Stream CSV files from the dataset's bronze folders, including folders created later."""
    return FileStream(
        _stream_new_files(spark, dataset.bronze_pattern(bronze_dir)), dataset.file_rows
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> FileStream:
    """Stream Parquet data from ``path``, which is either a single file or a folder that is scanned recursively."""
    # Spark expects a plain path to be an existing folder. A glob can also match a file or a path not yet created.
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    pattern = storage.join(storage.literal(parent), "{" + storage.literal(name) + "}")
    return FileStream(
        _stream_new_files(spark, pattern, batch_bytes),
        partial(read_parquet_files, schema=schema),
    )


def text_stream(spark: SparkSession, input_dir: str) -> FileStream:
    """Stream text files under ``input_dir``, reading them with ``read_lines``."""

    def read_files(session: SparkSession, paths: Sequence[str]) -> DataFrame:
        return read_lines(session, [storage.literal(path) for path in paths])

    return FileStream(_stream_new_files(spark, input_dir), read_files)


def for_each_batch(
    streams: Sequence[FileStream],
    batch_fn: Callable,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` for each micro-batch with one DataFrame per stream and the batch ID.

    ``batch_fn`` must be idempotent, because the last batch may be replayed.
    """

    def process_files(
        spark: SparkSession, files: list[list[str]], batch_id: int
    ) -> None:
        batch_fn(
            *(
                stream.read(spark, paths)
                for stream, paths in zip(streams, files, strict=True)
            ),
            batch_id
        )

    return for_each_file_batch(streams, process_files, target, every)


def for_each_file_batch(
    streams: Sequence[FileStream], batch_fn: Callable, target: str, every: str | None
) -> StreamingQuery:
    """Like ``for_each_batch``, but pass ``batch_fn`` the batch's session, each stream's file paths and the batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files = sorted(batch_df.collect())
        with disposable_scratch(batch_df.sparkSession):
            batch_fn(
                batch_df.sparkSession,
                [
                    [path for idx, path in new_files if idx == i]
                    for i in range(len(streams))
                ],
                batch_id,
            )

    files_df = union_all(
        stream.files.select(F.lit(idx).alias("feed"), "path")
        for idx, stream in enumerate(streams)
    )
    # Keep the checkpoint hidden inside the target folder, so it is moved or deleted together with the data.
    checkpoint_dir = storage.join(target, "_checkpoint")
    writer = files_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def _stream_new_files(
    spark: SparkSession, pattern: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    # Raise maxFileAge: by default, Spark skips new files modified more than a week before the newest file.
    options = {
        "maxFileAge": "36500d",
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": batch_bytes,
    }
    return spark.readStream.load(pattern, "binaryFile", _FILE_SCHEMA, **options).select(
        "path"
    )
