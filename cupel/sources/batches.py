"""Datasets appended in numbered batches, any of which may be replayed."""

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cupel.sources import storage
from cupel.sources.tables import coalesce_for_write, read_parquet_files, create_local_df

BATCH_COLUMN = "batch_no"

# Session config key and default for the number of consecutive small batches that triggers compaction.
MERGED_BATCHES_CONF = "spark.cupel.mergedBatches", "16"

# Folders of at least this size are never rewritten, which bounds the cost of compaction.
SMALL_BYTES = 128 << 20


class _BatchRange(NamedTuple):
    """An inclusive range of batches, ``first`` to ``last``, stored in one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{BATCH_COLUMN}={self.first:d}" + (
            f"..{self.last:d}" if self.last != self.first else ""
        )


class BatchFolder:
    """A Parquet dataset under ``root`` with one subfolder per batch, or per batch range merged by ``compact``.

    A batch becomes visible only once it is complete. Rewriting it, on retry or replay, overwrites
    its previous output, which makes appends idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_no`` and return a DataFrame over the written files."""
        return self._write(_BatchRange(batch_no, batch_no), df)

    def adopt(self, batch_no: int, source_path: str) -> str:
        """Move the completed Parquet folder ``source_path`` into place as batch ``batch_no``. Return its new path."""
        batch_range = _BatchRange(batch_no, batch_no)
        with storage.swapping_in(self.spark, self.root) as staging_dir:
            storage.move(
                self.spark, source_path, storage.join(staging_dir, batch_range.name)
            )
        return self._path(batch_range)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches with the given ``schema``."""
        return self._read(self._runs()[0], schema)

    def read_before(self, batch_no: int, schema: StructType | str) -> DataFrame:
        """Read the batches before ``batch_no``. The result is the same when that batch is replayed."""
        return read_parquet_files(self.spark, self.paths_before(batch_no), schema)

    def paths_before(self, batch_no: int) -> list[str]:
        """Return the folders that cover each batch before ``batch_no`` exactly once."""
        return [
            self._path(batch_range)
            for batch_range in self._runs()[0]
            if batch_range.last < batch_no
        ]

    def read_numbered(self, schema: StructType | str) -> DataFrame:
        """Read all batches with ``schema`` plus ``BATCH_COLUMN``. Only valid for datasets that are never compacted."""
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        full_schema = StructType([*data_schema, StructField(BATCH_COLUMN, LongType())])
        if not storage.exists(self.spark, self.root):
            return create_local_df(self.spark, [], full_schema)
        return (
            self.spark.read.schema(full_schema)
            .parquet(self.root)
            .select(*full_schema.names)
        )

    def compact(
        self, before: int, schema: StructType | str, order_by: Sequence[str]
    ) -> None:
        """Compact the latest small folders once enough accumulate. Batches below ``before`` must never be replayed.

        A single rename commits the merged folder and supersedes its sources, so a crash cannot lose or
        duplicate rows. The sources are then moved aside, which fails any query that is still reading them.
        """
        active, superseded = self._runs()
        eligible = [r for r in active if r.last < before]
        min_folders = max(int(self.spark.conf.get(*MERGED_BATCHES_CONF)), 2)
        small_ranges = (
            list(takewhile(self._is_small, reversed(eligible)))
            if len(eligible) >= min_folders
            else []
        )
        if len(small_ranges) >= min_folders:
            merged_df = coalesce_for_write(
                self._read(small_ranges, schema)
            ).sortWithinPartitions(*order_by)
            self._write(
                _BatchRange(small_ranges[-1].first, small_ranges[0].last), merged_df
            )
            superseded += small_ranges
        storage.set_aside(
            self.spark, self.root, [batch_range.name for batch_range in superseded]
        )

    def _runs(self) -> tuple[list[_BatchRange], list[_BatchRange]]:
        """Return the active batch ranges in order, and the ranges superseded by compaction."""
        folder_bounds = (
            name.partition("=")[2].split("..")
            for name in storage.list_children(
                self.spark, self.root, f"{BATCH_COLUMN}=*"
            )
        )
        batch_ranges = (
            _BatchRange(int(bounds[0]), int(bounds[-1])) for bounds in folder_bounds
        )
        active = []
        superseded = []
        for batch_range in sorted(batch_ranges, key=lambda r: (r.first, -r.last)):
            (
                superseded if active and batch_range.last <= active[-1].last else active
            ).append(batch_range)
        return active, superseded

    def _is_small(self, batch_range: _BatchRange) -> bool:
        return (
            storage.get_disk_usage(self.spark, self._path(batch_range)).bytes
            < SMALL_BYTES
        )

    def _write(self, batch_range: _BatchRange, df: DataFrame) -> DataFrame:
        with storage.swapping_in(self.spark, self.root) as staging_dir:
            df.write.parquet(storage.join(staging_dir, batch_range.name))
        return self._read([batch_range], df.schema)

    def _read(
        self, batch_ranges: Sequence[_BatchRange], schema: StructType | str
    ) -> DataFrame:
        return read_parquet_files(
            self.spark, list(map(self._path, batch_ranges)), schema
        )

    def _path(self, batch_range: _BatchRange) -> str:
        return storage.join(self.root, batch_range.name)
