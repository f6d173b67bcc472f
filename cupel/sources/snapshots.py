"""Versioned datasets that can be replaced without breaking concurrent readers.

Overwriting a Parquet folder deletes the old files before the new ones exist. Here each new version is
written to the next numbered subfolder instead, and becomes visible only once it has a marker file::

    sales/snapshot=1/_published-0   superseded, still intact for in-flight queries
    sales/snapshot=2/_published-0   current
    sales/snapshot=3/               left by an interrupted run, never read

A dataset supports one writer at a time. This module never deletes snapshots: ``superseded`` lists
those that the owner's retention policy may expire.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.errors import MissingDatasetError
from cupel.sources import storage
from cupel.sources.tables import read_parquet

SNAPSHOT_COLUMN = "snapshot"
_PUBLISHED_MARKER_PREFIX = "_published-"
_WITHDRAWN_MARKER = "_withdrawn"


class SnapshotFolder:
    """The snapshots of one dataset under ``root``."""

    PREFIX = f"{SNAPSHOT_COLUMN}="

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def snapshots_root(self) -> str:
        """The parent folder of all snapshots."""
        return self.root

    def path(self, snapshot_no: int) -> str:
        """Return the folder of snapshot ``snapshot_no``."""
        return storage.join(self.snapshots_root, f"{self.PREFIX}{snapshot_no}")

    def next_number(self) -> int:
        """Return the number after the highest existing snapshot, published or not."""
        return max(self._numbers(), default=0) + 1

    def published(self) -> list[int]:
        """Return the numbers of all published snapshots in ascending order."""
        return [
            snapshot_no
            for snapshot_no in self._numbers()
            if self._progress_of(snapshot_no) is not None
        ]

    def exists(self) -> bool:
        """Return whether a published snapshot exists."""
        return self._newest_published() is not None

    def current(self) -> str:
        """Return the folder of the current snapshot."""
        return self.path(self.current_number())

    def current_number(self) -> int:
        """Return the number of the latest published snapshot."""
        latest = self._newest_published()
        if latest is None:
            raise MissingDatasetError(f"no finished load has written {self.root}")
        return latest[0]

    def previous(self) -> str:
        """Return the folder of the snapshot published before the current one."""
        published = self.published()
        if len(published) < 2:
            raise MissingDatasetError(f"{self.root} has no earlier snapshot")
        return self.path(published[-2])

    def progress(self) -> int:
        """Return the progress value published with the current snapshot, or 0 if there is no snapshot."""
        latest = self._newest_published()
        return latest[1] if latest else 0

    def superseded(self) -> list[str]:
        """Return the folders of all snapshots older than the current one."""
        current_no, _ = self._newest_published() or (0, 0)
        return [
            self.path(snapshot_no)
            for snapshot_no in self._numbers()
            if snapshot_no < current_no
        ]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot. Pass ``schema`` to avoid inferring it from the files."""
        return read_parquet(self.spark, self.current(), schema)

    def publish(self, snapshot_no: int, progress: int = 0) -> None:
        """Make a fully written snapshot current.

        Incremental jobs pass the high-water mark of their numbered input as ``progress``. Data
        and progress are then committed atomically, so no increment is applied twice.
        """
        storage.mark(
            self.spark,
            storage.join(
                self.path(snapshot_no), f"{_PUBLISHED_MARKER_PREFIX}{progress}"
            ),
        )

    def roll_back(self) -> str:
        """Roll back to the previous snapshot and return its folder. No data is copied or deleted."""
        previous_path = self.previous()
        storage.mark(
            self.spark,
            storage.join(self.path(self.current_number()), _WITHDRAWN_MARKER),
        )
        return previous_path

    @contextmanager
    def draft(self, progress: int = 0) -> Iterator[str]:
        """Yield a new snapshot folder to write to, and publish it unless the block raises."""
        snapshot_no = self.next_number()
        yield self.path(snapshot_no)
        self.publish(snapshot_no, progress)

    def replace(self, rows: DataFrame, progress: int = 0) -> DataFrame:
        """Replace the whole dataset with ``rows`` and read them back. They may be derived from the current snapshot."""
        with self.draft(progress) as path:
            rows.write.parquet(path)
        return read_parquet(self.spark, path, rows.schema)

    def _numbers(self) -> list[int]:
        return storage.numbered(self.spark, self.snapshots_root, self.PREFIX)

    def _progress_of(self, snapshot_no: int) -> int | None:
        """Return the progress value a snapshot was published with, or None if it is unpublished or rolled back."""
        if storage.exists(
            self.spark, storage.join(self.path(snapshot_no), _WITHDRAWN_MARKER)
        ):
            return None
        return max(
            storage.numbered(
                self.spark, self.path(snapshot_no), _PUBLISHED_MARKER_PREFIX
            ),
            default=None,
        )

    def _newest_published(self) -> tuple[int, int] | None:
        for snapshot_no in reversed(self._numbers()):
            if (progress := self._progress_of(snapshot_no)) is not None:
                return snapshot_no, progress
        return None
