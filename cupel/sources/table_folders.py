"""Parquet datasets that multiple jobs modify one at a time through loads, appends, rewrites and backfills.

Each snapshot records its schema and partitioning, which later writes follow. It also tracks the source files
that have been loaded, so that no job ingests them twice.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import ConsistencyError
from cupel.functions.text import column
from cupel.sources import storage
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import read_parquet, create_local_df

WriteMode = Literal["append", "replace"]

# Callback that commits a staged write. The staged files are invisible to readers until it is called.
Commit = Callable[[], None]

_LAYOUT = "_layout.json"
_SOURCES = "_sources"
_APPENDS = "_appends"
_SOURCE_SCHEMA = "source string, only_partition int"


class Layout(NamedTuple):
    """A dataset's schema and partition columns."""

    schema: StructType
    partition_by: tuple[str, ...] = ()


class TableFolder(SnapshotFolder):
    """A Parquet dataset stored as versioned snapshots."""

    def layout(self, version: int | None = None) -> Layout:
        """Return the layout of snapshot ``version``, or of the current snapshot by default.

        Data from an external writer has no layout metadata, so its layout is inferred from the files.
        """
        resolved_version = self.current_number() if version is None else version
        if storage.exists(
            self.spark,
            layout_path := storage.join(self.path(resolved_version), _LAYOUT),
        ):
            schema, partition_by = json.loads(
                storage.read_text(self.spark, layout_path)
            )
            return Layout(StructType.fromJson(schema), tuple(partition_by))
        partition_by = []
        snapshot_dir = (
            self.current() if version is None else self.path(resolved_version)
        )
        folder = snapshot_dir
        while partitions := storage.list_children(self.spark, folder, "[^_.]*=*"):
            partition_by.append(partitions[0].partition("=")[0])
            folder = storage.join(folder, partitions[0])
        return Layout(
            read_parquet(self.spark, snapshot_dir).schema, tuple(partition_by)
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot."""
        return super().read(schema or self.layout().schema)

    def replace(self, rows: DataFrame, progress: int = 0) -> DataFrame:
        """Replace the dataset with an unpartitioned snapshot of ``rows`` and read it back."""
        with self.draft(progress) as path:
            self.write_snapshot(path, rows)
        return self.read(rows.schema)

    def write(self, rows: DataFrame, mode: WriteMode) -> None:
        """Append ``rows`` as new files or replace the dataset with them, depending on ``mode``."""
        self.prepare(rows, mode)()

    def prepare(
        self,
        rows: DataFrame,
        mode: WriteMode,
        partition_by: Sequence[str] = (),
        sources: Sequence[str] = (),
    ) -> Commit:
        """Stage ``rows``, record ``sources`` as their source files, and return a commit callback.

        Appends use the existing layout and fill columns missing from ``rows`` with nulls.
        """
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        if mode == "replace" or not self.exists():
            version = self.next_number()
            self.write_snapshot(self.path(version), rows, partition_by)
            self._note_sources(self.path(version), sources)
            return partial(self.publish, version)

        schema, partition_by = self.layout()
        appends_dir = storage.join(self.path(self.current_number()), _APPENDS)
        append_id = uuid.uuid4().hex
        staging_dir = storage.join(appends_dir, f"_incoming-{append_id}")
        conform_to_schema(rows, schema).write.partitionBy(*partition_by).parquet(
            staging_dir
        )
        self._note_sources(staging_dir, sources)

        def commit() -> None:
            storage.move(self.spark, staging_dir, storage.join(appends_dir, append_id))
            self.finish_appends()

        return commit

    def finish_appends(self) -> None:
        """Move the files of committed appends into the current snapshot, resuming any interrupted moves."""
        snapshot = self.path(self.current_number())
        for name in storage.list_children(
            self.spark, appends_dir := storage.join(snapshot, _APPENDS)
        ):
            storage.move_files(
                self.spark, storage.join(appends_dir, name), self.current()
            )
            storage.move_files(
                self.spark,
                storage.join(appends_dir, name, _SOURCES),
                storage.join(snapshot, _SOURCES),
            )
            storage.move(
                self.spark,
                storage.join(appends_dir, name),
                storage.join(appends_dir, storage.REPLACED, name),
            )

    def prepare_rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> tuple[DataFrame, Commit]:
        """Apply ``transform`` to the current snapshot and return the staged result and a commit callback.

        Source file tracking is carried over, as is the partitioning unless ``partition_by`` overrides it.
        """
        self.finish_appends()
        old_layout = self.layout()
        version = self.next_number()
        rows = transform(self.read(old_layout.schema))
        layout = self.write_snapshot(
            self.path(version),
            rows,
            partition_by or old_layout.partition_by,
            rows_per_file,
        )
        if storage.exists(
            self.spark, storage.join(self.path(self.current_number()), _SOURCES)
        ):
            self.sources().hint("rebalance").write.json(
                storage.join(self.path(version), _SOURCES)
            )
        return read_parquet(self.spark, self.path(version), layout.schema), partial(
            self.publish, version
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], **options
    ) -> DataFrame:
        """Run ``prepare_rewrite``, commit the result and read back the new snapshot."""
        _, commit = self.prepare_rewrite(transform, **options)
        commit()
        return self.read()

    def write_snapshot(
        self,
        path: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> Layout:
        """Write ``rows`` and their layout metadata to the unpublished snapshot at ``path``."""
        rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *partition_by
        ).parquet(path)
        if partition_by and not storage.list_children(self.spark, path, "*=[^_]*"):
            # Write an empty placeholder partition: plain Parquet readers infer the schema from a data file
            # and the partition column types from folder names.
            rows.limit(0).drop(*partition_by).write.parquet(
                storage.join(path, *(f"{name}=0" for name in partition_by))
            )
        fields = sorted(
            rows.schema.toNullable(), key=lambda field: field.name in partition_by
        )
        layout = Layout(StructType(fields), tuple(partition_by))
        layout_json = json.dumps([layout.schema.jsonValue(), partition_by])
        storage.write_text(self.spark, storage.join(path, _LAYOUT), layout_json)
        return layout

    def set_aside_other_layouts(self) -> None:
        """Archive snapshots whose layout differs from the current one, so the rest can be read in a single scan."""
        current_version = self.current_number()
        for version in self._numbers():
            is_complete = storage.exists(
                self.spark, storage.join(self.path(version), _LAYOUT)
            )
            if (
                version != current_version
                and is_complete
                and self.layout(version) != self.layout(current_version)
            ):
                storage.move_files(
                    self.spark,
                    self.path(version),
                    storage.join(self.path(version), storage.REPLACED),
                )
        storage.move_files(
            self.spark,
            storage.join(self.path(current_version), storage.REPLACED),
            self.path(current_version),
        )

    def sources(self) -> DataFrame:
        """Return the loaded ``source`` files. ``only_partition`` is set if only that partition's rows were loaded."""
        if self.exists():
            self.finish_appends()
            if storage.exists(
                self.spark,
                sources_dir := storage.join(self.path(self.current_number()), _SOURCES),
            ):
                return self.spark.read.json(
                    storage.join(storage.literal(sources_dir), "*.json"), _SOURCE_SCHEMA
                )
        return create_local_df(self.spark, [], _SOURCE_SCHEMA)

    def note_partition_sources(self, sources: Sequence[str], partition: int) -> None:
        """Record ``sources`` as loaded for a single partition."""
        self._note_sources(self.path(self.current_number()), sources, partition)

    def _note_sources(
        self, folder: str, sources: Sequence[str], partition: int | None = None
    ) -> None:
        if sources:
            lines = "\n".join(
                json.dumps({"source": source, "only_partition": partition})
                for source in sources
            )
            storage.write_text(
                self.spark,
                storage.join(folder, _SOURCES, f"{uuid.uuid4().hex}.json"),
                lines,
            )


class OpenFolder(TableFolder):
    """A dataset that exposes only its current snapshot directly in ``root``, so any Parquet reader can load it.

    All other snapshots are kept in a hidden subfolder. Existing files from an external writer become snapshot 0.

    The trade-off is that replacing the data moves files, so concurrent queries may fail. Interrupted moves
    are completed by the next job that uses the dataset.
    """

    _HIDDEN, _SHOWN = "_snapshots", "_shown-"

    @classmethod
    def lies_at(cls, folder: SnapshotFolder) -> bool:
        """Return whether ``folder`` is an ``OpenFolder`` or holds plain Parquet that would be converted to one."""
        names = storage.list_children(
            folder.spark, folder.root, f"{{{cls._HIDDEN},[^_.]*}}"
        )
        return any(not name.startswith(cls.PREFIX) for name in names)

    @property
    def snapshots_root(self) -> str:
        return storage.join(self.root, self._HIDDEN)

    def current(self) -> str:
        """Move the current snapshot's files into ``root`` if needed, and return ``root``."""
        target_version = self.current_number()
        marker_ids = storage.numbered(self.spark, self.snapshots_root, self._SHOWN)
        marker_prefix = storage.join(self.snapshots_root, self._SHOWN)
        visible_version = (
            int(storage.read_text(self.spark, f"{marker_prefix}{marker_ids[-1]}"))
            if marker_ids
            else 0
        )
        if visible_version != target_version:
            storage.move_files(self.spark, self.root, self.path(visible_version))
            storage.write_text(
                self.spark, f"{marker_prefix}{len(marker_ids) + 1}", str(target_version)
            )
        storage.move_files(self.spark, self.path(target_version), self.root)
        return self.root

    def publish(self, version: int, progress: int = 0) -> None:
        super().publish(version, progress)
        self.current()

    def roll_back(self) -> str:
        super().roll_back()
        return self.current()

    def _numbers(self) -> list[int]:
        if not (versions := super()._numbers()) and storage.list_children(
            self.spark, self.root
        ):
            super().publish(0)
            return [0]
        return versions


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to ``schema``, filling missing columns with nulls. Extra columns raise ``ConsistencyError``."""
    input_types = {field.name.lower(): field.dataType for field in rows.schema}
    target_types = {field.name.lower(): field.dataType for field in schema}
    if extra_cols := [name for name in input_types if name not in target_types]:
        raise ConsistencyError(
            f"nothing was written, because the stored dataset has no column {', '.join(extra_cols)}"
        )
    if rows.columns == schema.names and input_types == target_types:
        return rows

    def column_or_null(name: str) -> Column:
        return column(name) if name.lower() in input_types else F.lit(None)

    return rows.select(
        *(
            column_or_null(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
