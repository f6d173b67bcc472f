"""Atomic partition overwrites for datasets that are too large to rewrite in full.

Spark's dynamic partition overwrite deletes a partition before moving the new files in, so a merge
that fails at that point loses its own input. Here each snapshot contains only the partitions it
rewrote, and each partition is read from the latest published snapshot that contains it::

    order_lines/partitions/snapshot=1/part=2022400000/   current
    order_lines/partitions/snapshot=1/part=2022400001/   superseded
    order_lines/partitions/snapshot=2/part=2022400001/   current

A partition is one hash bucket of keys within one period. The last five digits of its ID are the bucket.
"""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.session import unsorted_writes
from cupel.sources import storage
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import read_parquet_files

_PARTITION_COLUMN = "part"
_BUCKETS_MARKER_PREFIX = "_buckets-"
MAX_BUCKETS = 100_000


class PartitionedFolder:
    """A dataset under ``root``, partitioned by ``period`` (a non-null integer) and by a hash of ``key``.

    The number of ``buckets`` is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Column,
        key: Sequence[str],
        buckets: int = 1,
    ):
        self._spark = spark
        self._root = root
        self.key = key
        # Use a subfolder so these partial snapshots can't be mistaken for full snapshots.
        self._snapshots = SnapshotFolder(spark, storage.join(root, "partitions"))
        self._buckets = min(
            storage.numbered(spark, root, _BUCKETS_MARKER_PREFIX),
            default=min(buckets, MAX_BUCKETS),
        )
        # Use the same hash as Spark's shuffle partitioning, so each merge task writes to only a few buckets.
        self.partition = period.cast("bigint") * MAX_BUCKETS + F.pmod(
            F.hash(*key), F.lit(self._buckets)
        )

    @staticmethod
    def bucket_of(partition_id: int) -> int:
        """Return the hash bucket that a partition belongs to."""
        return partition_id % MAX_BUCKETS

    def current(self) -> dict[int, str]:
        """Map each partition ID to its current folder."""
        return dict(self._published_folders())

    def superseded(self) -> list[str]:
        """Return the partition folders that have been replaced by newer ones."""
        current_paths = self.current()
        return [
            path
            for partition_id, path in self._published_folders()
            if path != current_paths[partition_id]
        ]

    def read(self, schema: StructType) -> DataFrame:
        """Read the current version of every partition."""
        return read_parquet_files(self._spark, list(self.current().values()), schema)

    def replace(self, partition_ids: Collection[int], rows: DataFrame) -> None:
        """Write ``rows``, atomically overwriting ``partition_ids`` and any other partitions the rows belong to."""
        if not storage.numbered(self._spark, self._root, _BUCKETS_MARKER_PREFIX):
            storage.mark(
                self._spark,
                storage.join(self._root, f"{_BUCKETS_MARKER_PREFIX}{self._buckets}"),
            )
        with self._snapshots.draft() as path, unsorted_writes(rows.sparkSession):
            rows.withColumn(_PARTITION_COLUMN, self.partition).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
            # A partition that is now empty still needs a folder, or its previous version would stay current.
            for partition_id in set(partition_ids).difference(self._numbers_in(path)):
                storage.mark(
                    self._spark,
                    storage.join(path, f"{_PARTITION_COLUMN}={partition_id}", "_empty"),
                )

    def _published_folders(self) -> Iterator[tuple[int, str]]:
        for path in map(self._snapshots.path, self._snapshots.published()):
            for partition_id in self._numbers_in(path):
                yield partition_id, storage.join(
                    path, f"{_PARTITION_COLUMN}={partition_id}"
                )

    def _numbers_in(self, snapshot_path: str) -> list[int]:
        return storage.numbered(self._spark, snapshot_path, f"{_PARTITION_COLUMN}=")
