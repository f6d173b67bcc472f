"""Upsert changes into Parquet datasets, keeping only the latest row per key according to ``order_by``.

Selecting the latest row is idempotent and commutative, so batches can arrive out of order or be
replayed, and an interrupted merge can simply be rerun. Keys must not be null.

Neither merge strategy rewrites the whole dataset for every batch. ``merge_into_partitions`` suits
fact tables, whose changes are concentrated in a few recent partitions. ``KeyedTable`` suits
dimension tables, whose changes are few but scattered across the table.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.grouping import aggregate_small_groups
from cupel.operators.latest import latest_rows
from cupel.operators.lookup import can_broadcast
from cupel.sources import storage
from cupel.sources.partitions import PartitionedFolder
from cupel.sources.scratch import materialize
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import read_parquet_files

_KEY_HASH = "_key_hash"

# Number of 64-bit words in the duplicate-key bitmap, which bounds its broadcast size.
BITMAP_WORDS = 1 << 20


def merge_into_partitions(
    target: PartitionedFolder,
    changes: DataFrame,
    incoming_partitions: Collection[int],
    order_by: Sequence[str],
    change_count: int | None = None,
) -> None:
    """Upsert materialized ``changes``, rewriting only ``incoming_partitions`` and partitions containing a changed key.

    A key always maps to the same bucket, so the lookup scans only the keys in the incoming buckets, skipping
    periods already due to be rewritten. Small batches are broadcast to avoid a shuffle. Passing
    ``change_count`` saves a pass over the changes.
    """
    partition_paths = target.current()
    affected_partitions = set(incoming_partitions)
    buckets = set(map(target.bucket_of, incoming_partitions))

    def read_partitions(partitions: Collection[int]) -> DataFrame:
        return read_parquet_files(
            changes.sparkSession,
            [partition_paths[part] for part in partitions],
            changes.schema,
        )

    if partitions_to_scan := [
        part
        for part in partition_paths.keys() - affected_partitions
        if target.bucket_of(part) in buckets
    ]:
        # A hash collision only causes an unnecessary rewrite; it does not affect correctness.
        key_hash = F.xxhash64(*target.key).alias(_KEY_HASH)
        changed_hashes = changes.select(key_hash)
        changed_hashes = (
            F.broadcast(changed_hashes)
            if can_broadcast(changed_hashes)
            else changed_hashes.distinct()
        )
        matches = (
            read_partitions(partitions_to_scan)
            .select(key_hash, target.partition.alias("part"))
            .join(changed_hashes, _KEY_HASH, "semi")
        )
        affected_partitions.update(matches.agg(F.collect_set("part")).collect()[0][0])
    existing_rows = (
        read_partitions(partitions_to_rewrite)
        if (partitions_to_rewrite := partition_paths.keys() & affected_partitions)
        else None
    )
    target.replace(
        affected_partitions,
        deduplicate_stored_rows(
            changes, target.key, order_by, change_count, existing_rows
        ),
    )


def deduplicate_stored_rows(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
    existing_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key, optimized for materialized ``rows`` with few duplicate keys.

    Duplicates are detected by counting key hashes and flagged in a bitmap, so unflagged rows skip the
    shuffle. A unique key whose bit collides with a duplicate's is shuffled unnecessarily, but the
    result is the same.

    Passing ``row_count`` avoids counting ``rows``. ``existing_rows`` are deduplicated together with
    ``rows`` but are already unique by key, so they are excluded from hot key detection.
    """
    all_rows = rows if existing_rows is None else rows.unionByName(existing_rows)
    if can_broadcast(all_rows):
        return latest_rows(all_rows, key, order_by)

    def word_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))

    def bit_mask(key_hash: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )

    hash_expr = F.xxhash64(*key)
    hash_col = F.col(_KEY_HASH)
    hash_counts = aggregate_small_groups(
        all_rows.select(hash_expr.alias(_KEY_HASH)),
        [_KEY_HASH],
        F.count("*").alias("rows"),
        row_count=(
            row_count
            if row_count is None or existing_rows is None
            else row_count + existing_rows.count()
        ),
        count_keys_in=rows.select(hash_expr.alias(_KEY_HASH)),
    )
    bitmap_words = (
        hash_counts.where("rows > 1")
        .groupBy(word_index(hash_col).alias("_word"))
        .agg(F.bit_or(bit_mask(hash_col)).alias("_bits"))
    )
    bitmap = F.broadcast(materialize(bitmap_words, "repeated-keys"))
    is_candidate = (word_index(hash_expr) == F.col("_word")) & (
        bit_mask(hash_expr).bitwiseAND(F.col("_bits")) != 0
    )
    candidate_rows, unique_rows = (
        all_rows.join(bitmap, is_candidate, how) for how in ("semi", "anti")
    )
    return latest_rows(candidate_rows, key, order_by).union(unique_rows)


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table of the latest row per key, stored as a snapshot plus pending changes.

    A merge only appends. The table is compacted into a new snapshot once the pending changes exceed
    ``max_pending_share`` of the stored bytes or span more than ``max_pending_files`` files.
    """

    folder: SnapshotFolder
    key: Sequence[str]
    order_by: Sequence[str]
    max_pending_share: float = 0.2
    max_pending_files: int = 1_000

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``."""
        spark = self.folder.spark
        latest_changes = latest_rows(changes, self.key, self.order_by)
        if not self.folder.exists():
            self.folder.replace(latest_changes)
            return
        snapshot_path = self.folder.current()
        latest_changes.write.parquet(_pending_folder(snapshot_path), "append")
        pending_usage = storage.get_disk_usage(spark, _pending_folder(snapshot_path))
        total_usage = storage.get_disk_usage(spark, snapshot_path)
        if (
            pending_usage.bytes > self.max_pending_share * total_usage.bytes
            or pending_usage.files > self.max_pending_files
        ):
            self.settle()

    def settle(self) -> DataFrame:
        """Compact pending changes into a new snapshot, so that no current file contains a superseded row."""
        has_pending = storage.exists(
            self.folder.spark, _pending_folder(self.folder.current())
        )
        return self.folder.replace(self.read()) if has_pending else self.read()

    def read(self) -> DataFrame:
        """Return the latest row per key, applying any pending changes to the snapshot."""
        spark = self.folder.spark
        snapshot_path = self.folder.current()
        snapshot_rows = spark.read.parquet(snapshot_path)
        if not storage.exists(spark, _pending_folder(snapshot_path)):
            return snapshot_rows

        pending_rows = spark.read.schema(snapshot_rows.schema).parquet(
            _pending_folder(snapshot_path)
        )
        changed_hashes = pending_rows.select(F.xxhash64(*self.key).alias(_KEY_HASH))
        return _deduplicate_candidate_keys(
            snapshot_rows.union(pending_rows), changed_hashes, self.key, self.order_by
        )


def _deduplicate_candidate_keys(
    rows: DataFrame,
    candidate_hashes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, assuming only keys whose hash is in ``candidate_hashes`` can have duplicates.

    If those hashes are small enough to broadcast, all other rows skip the shuffle.
    """
    if not can_broadcast(candidate_hashes):
        return latest_rows(rows, key, order_by)
    is_candidate = F.xxhash64(*key) == F.col(_KEY_HASH)
    candidate_rows, unique_rows = (
        rows.join(F.broadcast(candidate_hashes), is_candidate, how)
        for how in ("semi", "anti")
    )
    return latest_rows(candidate_rows, key, order_by).union(unique_rows)


def _pending_folder(snapshot_path: str) -> str:
    # Pending changes are stored in a hidden subfolder of their snapshot, so a new snapshot supersedes both.
    return storage.join(snapshot_path, "_pending", "changes")
