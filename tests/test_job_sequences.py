"""Tests that running jobs in sequence on one data lake never loses rows, duplicates them or restores deleted ones."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from cupel.datasets import CALENDAR, CUSTOMERS, SALES
from cupel.errors import ConsistencyError
from cupel.gold.views import GoldSchema
from cupel.plans.releases import publish_release
from cupel.silver.customers import (
    UPDATES_SCHEMA,
    latest_changes_table,
    merge_updates,
    purge_closed_accounts,
)
from cupel.silver.layer import SilverLayer
from cupel.silver.maintenance import backfill_year, cluster_dataset, compact
from cupel.sources import storage
from cupel.sources.tables import create_local_df
from cupel.streaming.sales import stream_to_silver
from tests.helpers import get_parquet_mtimes, rows_of, sale, create_sales_df, write_text

# (order year, customer key) for each source row. Customer 2 has closed their account.
SOURCE = [(2022, 1), (2022, 1), (2023, 2), (2023, 2), (None, 1)]
JOBS = ("load", "append", "backfill", "compact", "cluster", "purge")
SMALL_LAKE = (CALENDAR, SALES)


def make_customer_updates(spark, *changes: tuple):
    """Create an updates DataFrame from (customer_key, day, is_deleted) tuples, using fake email addresses."""
    rows = [
        (
            day,
            datetime(2024, 1, day),
            is_deleted,
            key,
            *[None] * 4,
            f"{key}@example.org",
            *[None] * 4,
        )
        for key, day, is_deleted in changes
    ]
    return create_local_df(spark, rows, UPDATES_SCHEMA)


def run_jobs_and_assert_sales(spark, root: Path, jobs: list[str]) -> None:
    """Run each job, then check ``gold.sales`` against an in-memory model of (year, customer, copies) rows."""
    silver = SilverLayer(spark, str(root))
    gold = GoldSchema(spark, f"gold_from_{root.name}")
    source_df = create_sales_df(
        spark,
        *(
            sale(order_date=year and f"1/1/{year}", customer_key=key)
            for year, key in SOURCE
        ),
    )
    source_df, batch_rows = source_df.coalesce(1), [(*row, 1) for row in SOURCE]
    silver.load(CUSTOMERS, CUSTOMERS.no_rows(spark))
    silver.load(SALES, source_df)
    expected_rows, extra_columns = batch_rows, set()
    for job in jobs:
        if job == "load":
            silver.load(SALES, source_df)
            expected_rows, extra_columns = batch_rows, extra_columns - {"copies"}
        elif job == "append":
            silver.load(SALES, source_df, "append")
            expected_rows = expected_rows + batch_rows
        elif job == "backfill":
            backfill_year(source_df, silver, 2023)
            expected_rows = [row for row in expected_rows if row[0] != 2023] + [
                row for row in batch_rows if row[0] == 2023
            ]
            extra_columns.add("order_year")
        elif job == "compact":
            compact(silver.folder("sales"))
            expected_rows = [
                (*row, count)
                for row, count in Counter(
                    row[:2] for row in expected_rows for _ in range(row[2])
                ).items()
            ]
            extra_columns.add("copies")
        elif job == "cluster":
            cluster_dataset(silver.folder("sales"), ["customer_key"])
        else:
            purge_closed_accounts(make_customer_updates(spark, (2, 1, True)), silver)
            expected_rows, batch_rows = (
                [
                    (year, None if key == 2 else key, copies)
                    for year, key, copies in rows
                ]
                for rows in (expected_rows, batch_rows)
            )
        published_df = gold.read(*gold.publish(silver, [SALES]))
        assert set(published_df.columns) == {
            *SALES.to_silver(source_df).columns,
            *extra_columns,
        }, jobs
        actual_df = published_df.selectExpr(
            "year(order_date)",
            "customer_key",
            "copies" if "copies" in extra_columns else "1",
        )
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected_rows), (
            job,
            jobs,
        )


def test_every_ordered_job_pair_keeps_sales_consistent(spark, tmp_path):
    sequences = [
        [job, job, *(step for other_job in JOBS[i + 1 :] for step in (other_job, job))]
        for i, job in enumerate(JOBS)
    ]
    assert (
        len({pair for sequence in sequences for pair in pairwise(sequence)})
        == len(JOBS) ** 2
    )
    with ThreadPoolExecutor(len(sequences)) as pool:
        list(
            pool.map(
                lambda sequence: run_jobs_and_assert_sales(
                    spark, tmp_path / sequence[0], sequence
                ),
                sequences,
            )
        )


def test_append_rejects_unknown_column(spark, silver):
    silver.load(SALES, create_sales_df(spark, sale()))
    with pytest.raises(ConsistencyError, match="channel"):
        silver.load(
            SALES,
            create_sales_df(spark, sale()).selectExpr("*", "'web' AS channel"),
            "append",
        )


def test_only_newer_update_restores_purged_account(spark, silver):
    export_df = make_customer_updates(spark, (1, 1, False), (2, 1, False)).drop(
        "update_id", "changed_at", "is_deleted"
    )
    silver.load(CUSTOMERS, export_df)
    silver.load(SALES, create_sales_df(spark, sale(customer_key=2)))
    merge_updates(make_customer_updates(spark, (2, 2, False)), silver)
    purge_closed_accounts(make_customer_updates(spark, (2, 5, True)), silver)
    files = get_parquet_mtimes(latest_changes_table(silver).folder.current())
    assert ds.dataset(list(files)).to_table()["email_address"].to_pylist() == [None]

    assert rows_of(
        merge_updates(
            make_customer_updates(spark, (1, 6, False), (2, 4, False)), silver
        ).select("customer_key")
    ) == [(1,)]
    assert silver.load(CUSTOMERS, export_df).rows == 1
    assert (
        merge_updates(make_customer_updates(spark, (2, 7, False)), silver).count()
        == silver.load(CUSTOMERS, export_df).rows
        == 2
    )


def test_views_stay_current_when_publishing_during_release_and_compacting_after(
    spark, silver, gold
):
    def publish_and_create_sales(_dataset):
        gold.publish(silver, [SALES])
        return create_sales_df(spark, sale(), sale())

    silver.load(SALES, create_sales_df(spark, sale()))
    publish_release(publish_and_create_sales, silver, gold, [SALES])
    assert gold.read("sales").count() == 2
    compact(silver.folder("sales"))
    backfill_year(create_sales_df(spark), silver, 2020)
    assert rows_of(
        gold.read(*gold.publish(silver, [SALES])).select("copies", "order_year")
    ) == [(2, 2023)]
    publish_release(publish_and_create_sales, silver, gold, [SALES])
    assert rows_of(gold.read("sales").select("copies", "order_year")) == [(1, 2023)] * 2


def test_external_readers_see_only_current_rows_in_preexisting_folder(
    spark, silver, gold, monkeypatch
):
    def get_visible_row_counts() -> set[int]:
        return {
            ds.dataset(f"{silver.root}/sales").count_rows(),
            gold.read("sales").count(),
        }

    def fail_after_first_move(*args) -> None:
        original_move(*args)
        raise InterruptedError

    SALES.to_silver(create_sales_df(spark, sale(), sale())).write.partitionBy(
        "file_year"
    ).parquet(f"{silver.root}/sales")
    initial_mtimes = get_parquet_mtimes(silver.root)
    original_move = storage.move
    gold.publish(silver, [SALES])
    assert (get_visible_row_counts(), get_parquet_mtimes(silver.root)) == (
        {2},
        initial_mtimes,
    )
    silver.load(SALES, create_sales_df(spark, sale()), "append")
    _, commit = silver.prepare(SALES, create_sales_df(spark, *[sale()] * 7), "replace")
    assert get_visible_row_counts() == {3}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", fail_after_first_move)
        commit()
    assert {silver.read(SALES).count()} == get_visible_row_counts() == {7}
    silver.folder("sales").roll_back()
    assert get_visible_row_counts() == {3}
