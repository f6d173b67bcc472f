"""Tests for ingesting exports, uploads and remote files into the bronze layer."""

import csv
import gzip
import io
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from cupel.bronze import uploads
from cupel.bronze.annual import split_by_order_year
from cupel.bronze.scans import compare_inferred_types, summarize_folders
from cupel.datasets import CATEGORIES, SALES
from cupel.functions.csv_records import BYTE_ORDER_MARK
from cupel.sources.snapshots import SnapshotFolder
from tests.helpers import (
    sort_nulls_first,
    rows_of,
    sale,
    create_sales_df,
    write_sales_csv,
    write_text,
)


def read_landed_files(folder) -> dict[str, bytes]:
    """Read all files except reports, success markers and checksums. Leftover partial files are included."""
    files = {
        path.relative_to(folder).as_posix(): path
        for path in folder.rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in files.items()
        if not re.search(r"(^|/)_|\.crc$", name)
    }


def test_scan_includes_files_with_copying_suffix(spark, tmp_path):
    for name in ("a.csv", "a._COPYING_"):
        write_text(tmp_path / "Sales_1" / name, "header\n1\n2\n")
    assert rows_of(summarize_folders(spark, str(tmp_path), "Sales")) == [
        ("Sales_1", 2, 1, 4)
    ]


def test_reads_annual_folders_as_one_dataset_regardless_of_file_extension(
    spark, tmp_path
):
    for name in (
        "Sales_2022/a.csv",
        "Sales_2023/b.cvs",
        "Sales_2024/c",
        "sales_2024/d.csv",
        "Old_Sales_2021/e.csv",
    ):
        write_sales_csv(tmp_path / name, sale(order_number=name))
    assert [row[0] for row in rows_of(SALES.bronze_rows(spark, str(tmp_path)))] == [
        "Sales_2022/a.csv",
        "Sales_2023/b.cvs",
        "Sales_2024/c",
    ]


def test_inferred_types_reveal_schema_drift(spark, tmp_path):
    write_text(
        tmp_path / CATEGORIES.bronze_folder / "a.csv",
        "Product_Category_Key,margin\n1,2\nn/a,2.5\n",
    )
    assert rows_of(compare_inferred_types(spark, str(tmp_path), [CATEGORIES])) == [
        ("categories", "Product_Category_Key", "string", "bigint"),
        ("categories", "margin", "double", None),
    ]


def test_rerunning_split_preserves_values_and_drops_stale_years(spark, tmp_path):
    target = SnapshotFolder(spark, str(tmp_path))
    split_by_order_year(create_sales_df(spark, sale(order_date="1/1/1999")), target)
    rows = [
        sale(order_number=' a,"b"\n'),
        sale(order_date="n/a", exported_at=datetime(2024, 3, 10, 2, 30, 0, 7)),
    ] * 2
    assert rows_of(
        SALES.bronze_rows(
            spark, split_by_order_year(create_sales_df(spark, *rows), target)
        )
    ) == sort_nulls_first(rows)


def test_upload_lines_are_numbered_consecutively_across_input_splits(
    spark, like_a_cluster, tmp_path
):
    lines = [
        BYTE_ORDER_MARK + "a,b",
        *(f"{number},é\rx" if number % 5 else "" for number in range(9000)),
    ]
    write_text(tmp_path / "big.csv", "".join(f"{line}\r\n" for line in lines))
    write_text(tmp_path / "misnamed.gz", "a\n\nlast")
    os.utime(tmp_path / "big.csv", (86_400, 86_400))

    lines_df = uploads.read_upload_files(spark, str(tmp_path))
    big_file_rows, misnamed_file_rows = (
        rows_of(lines_df.where(lines_df["file_url"].endswith(name)))
        for name in ("big.csv", "misnamed.gz")
    )
    assert [row[1:3] for row in misnamed_file_rows] == [(1, "a"), (2, ""), (3, "last")]
    assert [row[1:3] for row in big_file_rows] == list(
        enumerate(["a,b", *lines[1:]], start=1)
    )
    assert {row[3] for row in big_file_rows} == {datetime(1970, 1, 2)}


def test_split_uses_concurrent_writers_to_avoid_sorting(spark, tmp_path, monkeypatch):
    writer_limits = []
    original_save = DataFrameWriter.save

    def save_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    rows = [
        sale(order_date=f"1/1/{2020 + line_item % 3}", order_line_item=line_item)
        for line_item in range(9)
    ]
    output_dir = split_by_order_year(
        create_sales_df(spark, *rows).coalesce(1), SnapshotFolder(spark, str(tmp_path))
    )
    assert rows_of(SALES.bronze_rows(spark, output_dir)) == sort_nulls_first(rows)
    assert min(writer_limits) > 3


def test_split_preserves_rows_when_years_exceed_concurrent_writer_limit(
    spark, tmp_path
):
    rows = [
        sale(order_date=f"1/1/{1950 + line_item % 70}", order_line_item=line_item)
        for line_item in range(140)
    ]
    output_dir = split_by_order_year(
        create_sales_df(spark, *rows).coalesce(1), SnapshotFolder(spark, str(tmp_path))
    )
    assert rows_of(SALES.bronze_rows(spark, output_dir)) == sort_nulls_first(rows)
    assert len(list(tmp_path.glob("*/Sales_*"))) == 70
