"""Tests for gold views, ad hoc analyst SQL and materialized summaries."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from cupel.bronze import uploads
from cupel.datasets import CALENDAR, CATEGORIES, PRODUCTS, SALES, SUBCATEGORIES
from cupel.errors import MissingDatasetError
from cupel.gold.analyst_sql import (
    export_query_results,
    gold_adhoc_sql,
    run_query,
    query_sales_in_period,
)
from cupel.gold.hierarchy import publish_hierarchy
from cupel.gold.monthly_summary import VIEW, MonthlySummary
from cupel.silver.evolution import UPLOAD_FIELDS, EvolvingUploads
from cupel.sources.csv_files import read_csv
from cupel.sources.tables import create_local_df
from tests.helpers import (
    get_parquet_mtimes,
    get_physical_plan,
    rows_of,
    sale,
    create_sales_df,
    write_text,
)


def test_publish_reports_missing_dataset_and_leaves_views_unchanged(
    spark, silver, gold
):
    silver.load(SALES, create_sales_df(spark, sale()))
    with pytest.raises(MissingDatasetError, match="calendar"):
        gold.publish(silver, [SALES, CALENDAR])
    assert not spark.catalog.tableExists(gold.identifier("sales"))


def test_period_query_reads_appended_files_with_predicate_pushdown_and_column_pruning(
    spark, silver, gold
):
    silver.load(
        SALES,
        create_sales_df(
            spark, sale(order_date="11/30/2023"), sale(order_date="12/1/2023")
        ),
    )
    gold.publish(silver, [SALES])
    assert gold.read("sales").count() == 2
    silver.load(
        SALES,
        create_sales_df(spark, sale(order_date="1/31/2024"), sale(order_date=None)),
        "append",
    )

    sales_df = query_sales_in_period(gold, date(2023, 12, 1), date(2024, 1, 31))
    assert rows_of(sales_df.select("order_date")) == [
        (date(2023, 12, 1),),
        (date(2024, 1, 31),),
    ]
    assert "GreaterThanOrEqual(order_date,2023-12-01)" in get_physical_plan(sales_df)
    assert "customer_key" not in get_physical_plan(sales_df)


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW gold.sales",
        "WITH t AS (SELECT 1) INSERT INTO x SELECT * FROM t",
        "SELECT 1); DROP VIEW (v",
    ],
)
def test_run_query_rejects_ddl_and_dml(spark, statement):
    with pytest.raises(ParseException):
        run_query(spark, statement)


def test_run_query_preserves_order_and_binds_parameters(spark):
    statement = "WITH n AS (SELECT * FROM range(9)) SELECT id FROM n WHERE id < :limit ORDER BY id DESC;\n"
    assert [row.id for row in run_query(spark, statement, {"limit": 3}).collect()] == [
        2,
        1,
        0,
    ]


def test_failed_query_does_not_abort_other_exports(spark, tmp_path):
    succeeded, failed = export_query_results(
        spark,
        {"good": "SELECT 'a,b' AS text", "bad": "SELECT * FROM nowhere"},
        str(tmp_path),
        "csv",
    )
    assert rows_of(read_csv(spark, [succeeded.path])) == [("a,b",)]
    assert failed.path is None and "nowhere" in failed.error


def test_hierarchy_keeps_unmatched_categories_and_subcategories(
    spark, silver, gold, tmp_path
):
    write_text(
        tmp_path / CATEGORIES.bronze_folder / "a.csv",
        "product_category_key,category_name\n1,Tents\n2,Boats\n",
    )
    silver.load(
        SUBCATEGORIES,
        create_local_df(spark, [(10, "Domes", 1), (11, "", 9)], SUBCATEGORIES.schema),
    )
    products = [
        (key, subcategory, *[None] * 7)
        for key, subcategory in enumerate([10, 10, None, 99])
    ]
    silver.load(PRODUCTS, create_local_df(spark, products, PRODUCTS.schema))
    assert rows_of(publish_hierarchy(str(tmp_path), silver, gold)) == [
        (1, "Tents", 10, "Domes", 2),
        (2, "Boats", None, None, 0),
        (9, None, 11, None, 0),
    ]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, gold, tmp_path
):
    summary = MonthlySummary(str(tmp_path), gold)
    initial_rows = [
        sale(order_date="1/5/2023"),
        sale(order_date="2/5/2023"),
        sale(order_date="n/a"),
    ]
    late_rows = [
        sale(order_date="1/9/2023", customer_key=key, order_quantity=key)
        for key in (1, 2, None)
    ]
    assert (
        summary.refresh(1, SALES.to_silver(create_sales_df(spark, *initial_rows))) == 2
    )
    february_mtimes = get_parquet_mtimes(f"{summary.path}/order_month=2023-02-01")
    for _ in range(2):
        assert (
            summary.refresh(2, SALES.to_silver(create_sales_df(spark, *late_rows))) == 1
        )

    assert rows_of(summary.read()) == [
        (date(2023, 1, 1), 1, 4, 4, 2, 2),
        (date(2023, 2, 1), 1, 1, 1, 1, 1),
    ]
    assert (
        get_parquet_mtimes(f"{summary.path}/order_month=2023-02-01")
        == february_mtimes
        != {}
    )
    assert gold.read(VIEW).count() == 2


def test_schema_evolution_adds_view_columns_without_rewriting_files(
    spark, silver, gold
):
    def append_upload(load_no: int, *lines: str) -> None:
        rows = [
            (f"{load_no}.csv", line_no, line, datetime(2023, 1, 1))
            for line_no, line in enumerate(lines)
        ]
        lines_df = create_local_df(spark, rows, uploads.SCHEMA)
        headers = uploads.read_headers(lines_df)
        EvolvingUploads(silver, gold).append(
            load_no, uploads.classify_lines(lines_df, headers), headers
        )

    append_upload(1, "order_number,size", "SO1,L")
    initial_mtimes = get_parquet_mtimes(silver.root)
    for _ in range(2):
        append_upload(2, "Channel,ORDER_NUMBER", "web,SO2")
    assert gold.read(UPLOAD_FIELDS).columns == ["order_number", "size", "channel"]
    assert rows_of(gold.read(UPLOAD_FIELDS)) == [
        ("SO1", "L", None),
        ("SO2", None, "web"),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(silver.root).items()
