"""Tests that upserts keep the latest row per key and avoid unnecessary rewrites."""

import random

import pytest
from pyspark.sql import functions as F

from cupel.operators import grouping, upsert
from cupel.operators.latest import latest_rows
from cupel.operators.upsert import KeyedTable, merge_into_partitions
from cupel.session import CONCURRENT_WRITERS_CONF, unsorted_writes
from cupel.sources.partitions import PartitionedFolder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import create_local_df
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    get_parquet_mtimes,
    sort_nulls_first,
    rows_of,
    settings,
)

SCHEMA = "key int, at int, value string"


def keyed_table(spark, tmp_path, **limits) -> KeyedTable:
    return KeyedTable(SnapshotFolder(spark, str(tmp_path)), ["key"], ["at"], **limits)


def merge_partitioned_by_tens(spark, tmp_path, changes_df, buckets=1) -> list[tuple]:
    """Merge changes into a dataset partitioned by ``floor(at / 10)`` and return all its rows."""
    target = PartitionedFolder(
        spark, str(tmp_path), F.floor(F.col("at") / 10), ["key"], buckets
    )
    merge_into_partitions(
        target,
        changes_df,
        {partition for (partition,) in changes_df.select(target.partition).collect()},
        ["at"],
    )
    return rows_of(target.read(changes_df.schema))


@pytest.mark.parametrize("max_pending_share", [0, 1], ids=["rewritten", "pending"])
@pytest.mark.parametrize(
    "session_settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "shuffle"]
)
def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, session_settings, max_pending_share
):
    late_batch = [(1, 5, None), (2, None, "b")]
    early_batch = [(1, 4, "old"), (2, 0, "c"), (3, 1, "d"), (3, 1, "d")]
    table = keyed_table(spark, tmp_path, max_pending_share=max_pending_share)
    with settings(spark, session_settings):
        for batch in (late_batch, early_batch, late_batch):
            table.merge(create_local_df(spark, batch, SCHEMA))
        assert rows_of(table.read()) == [(1, 5, None), (2, 0, "c"), (3, 1, "d")]


def test_small_merges_defer_compaction_until_pending_file_limit(spark, tmp_path):
    table = keyed_table(spark, tmp_path, max_pending_files=6)
    table.merge(
        spark.range(20_000).selectExpr(
            "int(id) AS key", "0 AS at", "md5(string(id)) AS value"
        )
    )
    snapshot_numbers = []
    for key in range(7):
        table.merge(create_local_df(spark, [(key, 1, "new")], SCHEMA))
        snapshot_numbers.append(table.folder.current_number())
    assert snapshot_numbers[0] == 1 < snapshot_numbers[-1] < 4
    assert rows_of(table.read().groupBy("at").count()) == [(0, 19_993), (1, 7)]


def test_merge_rewrites_only_partitions_with_inserted_or_updated_keys(spark, tmp_path):
    merge_partitioned_by_tens(
        spark,
        tmp_path,
        create_local_df(
            spark, [(1, -5, "a"), (2, 15, "b"), (3, 25, "c"), (4, 35, "d")], SCHEMA
        ),
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    merged_rows = merge_partitioned_by_tens(
        spark,
        tmp_path,
        create_local_df(spark, [(1, 36, "moved"), (5, 45, "new")], SCHEMA),
    )

    assert merged_rows == [
        (1, 36, "moved"),
        (2, 15, "b"),
        (3, 25, "c"),
        (4, 35, "d"),
        (5, 45, "new"),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert {
        path.parent.name
        for path in get_parquet_mtimes(tmp_path)
        if path not in mtimes_before
    } == {"part=300000", "part=400000"}
    superseded_paths = PartitionedFolder(
        spark, str(tmp_path), F.col("at"), ["key"]
    ).superseded()
    assert [path.partition("/snapshot=1/")[2] for path in superseded_paths] == [
        "part=-100000",
        "part=300000",
    ]


def test_single_row_update_rewrites_one_bucket(spark, tmp_path):
    rows = [(key, 5, "old") for key in range(100)]
    merge_partitioned_by_tens(
        spark, tmp_path, create_local_df(spark, rows, SCHEMA), buckets=8
    )
    assert merge_partitioned_by_tens(
        spark, tmp_path, create_local_df(spark, [(0, 6, "new")], SCHEMA)
    ) == [(0, 6, "new"), *rows[1:]]
    assert [
        len(list(tmp_path.glob(f"partitions/snapshot={number}/part=*")))
        for number in (1, 2)
    ] == [8, 1]


def test_merge_interrupted_before_publish_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    initial_df, update_df = (
        create_local_df(spark, [row], SCHEMA) for row in ((1, 5, "a"), (1, 15, "b"))
    )
    merge_partitioned_by_tens(spark, tmp_path, initial_df)
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotFolder, "publish", lambda *_: None)
        assert merge_partitioned_by_tens(spark, tmp_path, update_df) == [(1, 5, "a")]
    assert merge_partitioned_by_tens(spark, tmp_path, update_df) == [(1, 15, "b")]


def test_merging_random_batches_matches_reference_implementation(
    spark, like_a_cluster, tmp_path
):
    rng, latest_by_key = random.Random(2), {}
    for batch_size in (0, 30, 3, 0, 8, 3):
        batch = [
            (rng.randrange(15), rng.randrange(-20, 60), rng.choice("ab"))
            for _ in range(batch_size)
        ]
        for row in batch:
            latest_by_key[row[0]] = max(row, latest_by_key.get(row[0], row))
        assert merge_partitioned_by_tens(
            spark, tmp_path, create_local_df(spark, batch, SCHEMA), buckets=3
        ) == sort_nulls_first(latest_by_key.values())


def test_large_merge_shuffles_only_rows_with_duplicate_keys(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    shuffled_rows = []

    def spy_latest_rows(df, *args):
        shuffled_rows.extend(rows_of(df))
        return latest_rows(df, *args)

    monkeypatch.setattr(upsert, "latest_rows", spy_latest_rows)
    old_rows = [(key, 5, "old") for key in range(100)]
    new_rows = [(key, 6, "new") for key in range(99, 200)]
    merge_partitioned_by_tens(spark, tmp_path, create_local_df(spark, old_rows, SCHEMA))
    assert merge_partitioned_by_tens(
        spark, tmp_path, create_local_df(spark, new_rows, SCHEMA)
    ) == [*old_rows[:-1], *new_rows]
    assert shuffled_rows == [old_rows[-1], new_rows[0]]


def test_merge_counts_only_existing_rows_and_checks_only_new_rows_for_hot_keys(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    old_rows = [(key, 5, "old") for key in range(100)]
    new_rows = [(0, 6, "new")] * 30
    merge_partitioned_by_tens(spark, tmp_path, create_local_df(spark, old_rows, SCHEMA))
    target = PartitionedFolder(spark, str(tmp_path), F.floor(F.col("at") / 10), ["key"])
    changes_df = create_local_df(spark, new_rows, SCHEMA)
    count_results = []
    hot_key_input_counts = []
    original_count = type(changes_df).count
    original_find_hot_keys = grouping.find_hot_keys
    monkeypatch.setattr(
        type(changes_df),
        "count",
        lambda df: count_results.append(original_count(df)) or count_results[-1],
    )
    monkeypatch.setattr(
        grouping,
        "find_hot_keys",
        lambda df, key: hot_key_input_counts.append(original_count(df))
        or original_find_hot_keys(df, key),
    )

    merge_into_partitions(target, changes_df, {0}, ["at"], len(new_rows))
    assert (count_results, hot_key_input_counts) == ([len(old_rows)], [len(new_rows)])
    assert rows_of(target.read(changes_df.schema)) == [new_rows[0], *old_rows[1:]]


def test_bitmap_collisions_with_duplicate_keys_do_not_drop_unique_rows(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "BITMAP_WORDS", 1)
    old_rows = [(key, 5, "old") for key in range(200)]
    new_rows = [(key, 6, "new") for key in range(30)]
    assert merge_partitioned_by_tens(
        spark, tmp_path, create_local_df(spark, old_rows + new_rows + new_rows, SCHEMA)
    ) == [*new_rows, *old_rows[30:]]


def test_unsorted_writes_preserves_session_config(spark):
    conf_key, max_writers = CONCURRENT_WRITERS_CONF
    with unsorted_writes(spark):
        with pytest.raises(KeyError), unsorted_writes(spark):
            raise KeyError
        assert spark.conf.get(conf_key) == max_writers
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: "3"}), unsorted_writes(spark):
        assert spark.conf.get(conf_key) == "3"
