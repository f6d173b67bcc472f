"""Tests that jobs produce physical plans that scale to large datasets."""

import re

import pytest

from cupel.datasets import SALES
from cupel.gold.all_sales import gold_all_sales
from tests.helpers import get_physical_plan, sale, write_sales_csv

SALES_COLUMNS_READ = {
    "monthly_revenue": {"order_date", "product_key", "order_quantity"},
    "customer_cohort_retention": {"order_date", "customer_key"},
    "daily_volume_anomalies": {"order_date", "territory_key"},
    "sales_late_arrivals": {"order_date", "file_year", "exported_at"},
    "approx_heavy_keys": {"product_key", "customer_key", "territory_key"},
}


def test_bronze_to_silver_has_no_shuffle(spark, tmp_path):
    write_sales_csv(tmp_path / "Sales_2023" / "a.csv", sale())
    assert "Exchange" not in get_physical_plan(SALES.silver_rows(spark, str(tmp_path)))
