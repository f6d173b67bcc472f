"""Tests for loading and maintaining the silver layer, including reruns and interruptions."""

import json
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.errors import HeaderMismatchError, MissingDatasetError
from cupel.quality.ledger import RunLedger
from cupel.silver.incremental import load_new_sales
from cupel.silver.layer import SilverLayer, build_silver
from cupel.silver.maintenance import backfill_year, cluster_dataset, compact
from cupel.silver.order_lines import silver_sales_upsert
from cupel.silver.preview import dataset_preview
from cupel.silver.repair import repair_from_order
from cupel.sources import storage
from tests.helpers import (
    get_parquet_mtimes,
    rows_of,
    sale,
    create_sales_df,
    write_sales_csv,
    write_text,
)


def test_load_returns_change_metrics(spark, silver):
    df = create_sales_df(
        spark,
        sale(order_date="n/a", stock_date="2/30/2023"),
        sale(order_number="so1", stock_date=""),
    )
    assert silver.load(SALES, df) == (2, ["multiply"], 1, 2)


@pytest.mark.parametrize(("mode", "rows"), [("append", 4), ("replace", 2)])
def test_rerun_duplicates_rows_only_in_append_mode(spark, silver, tmp_path, mode, rows):
    write_sales_csv(tmp_path / "bronze/Sales_2023/a.csv", sale(), sale())
    for _ in range(2):
        build_silver(spark, str(tmp_path / "bronze"), silver.root, mode, [SALES])
    assert silver.read(SALES).count() == rows


def test_ledger_records_totals_per_run(spark, silver):
    ledger = RunLedger("file_year")
    for measure, years in {"first": [2022], "second": [2022, 2023]}.items():
        silver.load(
            SALES,
            create_sales_df(spark, *(sale(file_year=year) for year in years)),
            "append",
        )
        ledger.record(silver.read(SALES), **{measure: F.count("*")})
    assert rows_of(ledger.report()) == [(2022, 1, 2), (2023, 0, 1)]


def test_repair_fills_missing_values_only_when_order_lines_agree(spark):
    rows = [
        sale(customer_key=1),
        sale(customer_key=2),
        sale(order_line_item=3, customer_key=None, order_date="n/a"),
    ]
    same_order_after_recoding = sale(order_number="TO1", territory_key=None)
    repaired_df = repair_from_order(
        create_sales_df(spark, *rows, same_order_after_recoding)
    )
    assert rows_of(
        repaired_df.select(
            "order_line_item", "order_date", "customer_key", "repaired_columns"
        )
    ) == [(3, date(2023, 1, 2), None, "order_date")]


def test_swapped_columns_fail_load_without_publishing(spark, silver, tmp_path):
    write_sales_csv(valid_path := tmp_path / "bronze/Sales_2022/a.csv", sale())
    swapped_csv = valid_path.read_text().replace(
        "product_key,customer_key", "customer_key,product_key"
    )
    write_text(tmp_path / "bronze/Sales_2023/b.csv", swapped_csv)
    with pytest.raises(HeaderMismatchError, match="Sales_2023/b.csv"):
        build_silver(spark, str(tmp_path / "bronze"), silver.root, datasets=[SALES])
    assert not silver.folder(SALES.name).exists()


def test_incremental_load_ingests_late_files_exactly_once_after_interruption(
    silver, tmp_path, monkeypatch
):
    def interrupt(*_) -> None:
        raise InterruptedError

    bronze = tmp_path / "bronze"
    write_sales_csv(
        bronze / "Sales_2023/a b.csv", sale(order_number="1"), sale(order_number="1")
    )
    load_new_sales(str(bronze), silver)
    write_sales_csv(
        bronze / "Sales_2023/late.csv", sale(order_number="2", order_date="1/1/2000")
    )
    # Interrupt the load before it commits, then before it moves its files, then before it is marked complete.
    for step in ("write_text", "move_files", "mark"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, step, interrupt)
            load_new_sales(str(bronze), silver)
    load_new_sales(str(bronze), silver)
    write_sales_csv(bronze / "Sales_2024/b.csv", sale(order_number="3"))
    loaded_df = load_new_sales(str(bronze), silver)
    assert rows_of(loaded_df.select("order_number", "load_no")) == [
        ("1", 1),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]


def test_compaction_sizes_files_and_accumulates_duplicate_counts(spark, silver):
    df = create_sales_df(spark, *(sale(product_key=key) for key in range(400)))
    folder = silver.folder(SALES.name)
    for _ in range(2):
        silver.load(SALES, df, "append")
    uncompacted_df = silver.read(SALES)
    assert compact(folder) == (800, len(uncompacted_df.inputFiles()), 400, 1)
    assert uncompacted_df.count() == 800

    silver.load(SALES, df, "append")
    assert compact(folder, target_file_bytes=4000).files_after > 2
    assert rows_of(silver.read(SALES).groupBy("copies").count()) == [(3, 400)]


def test_clustering_preserves_rows_and_range_partitions_files(spark, silver):
    order_dates = (
        [f"{1 + i % 12}/{1 + i % 28}/2023" for i in range(400)]
        + ["6/15/2023"] * 400
        + [None]
    )
    silver.load(
        SALES, create_sales_df(spark, *(sale(order_date=day) for day in order_dates))
    )
    original_df = silver.read(SALES)
    total_bytes = sum(path.stat().st_size for path in get_parquet_mtimes(silver.root))
    clustered_df = cluster_dataset(
        silver.folder(SALES.name), ["order_date"], target_file_bytes=total_bytes // 8
    )
    assert rows_of(clustered_df) == rows_of(original_df)

    stats_df = clustered_df.groupBy("_metadata.file_name").agg(
        F.min("order_date"), F.max("order_date"), F.count("*")
    )
    ranges = [row[1:] for row in rows_of(stats_df)]
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert max(row_count for _, _, row_count in ranges) < 200


def test_backfill_overwrites_only_target_year_partition(spark, silver):
    folder = silver.folder(SALES.name)
    rows = [sale(order_date=day) for day in ("1/1/2022", "1/1/2023", None)]
    silver.load(SALES, create_sales_df(spark, *rows), by_year=True)

    def get_other_partition_mtimes() -> dict:
        return {
            path: mtime
            for path, mtime in get_parquet_mtimes(folder.root).items()
            if path.parent.name != "order_year=2023"
        }

    mtimes_before = get_other_partition_mtimes()
    for _ in range(2):
        backfilled_df = backfill_year(create_sales_df(spark, *rows * 3), silver, 2023)
    assert rows_of(backfilled_df.groupBy("order_year").count()) == [
        (None, 1),
        (2022, 1),
        (2023, 3),
    ]
    assert get_other_partition_mtimes() == mtimes_before

    with pytest.raises(MissingDatasetError, match="2022"):
        backfill_year(create_sales_df(spark, rows[1]), silver, 2022)


def as_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return value.isoformat() if isinstance(value, date) else value


def test_silver_root_defaults_to_shared_scratch_folder(spark):
    assert SilverLayer(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
