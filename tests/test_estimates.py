"""Tests that sketch-based reports stay within their documented error bounds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel.reports.estimates import (
    approx_distinct_customers,
    approx_heavy_keys,
    approx_order_value_quantiles,
    build_buyer_sketches,
    estimate_distinct_buyers,
)
from tests.helpers import rows_of


@pytest.fixture(params=["large", "large_like_a_cluster", "awkward_dir", "empty_dir"])
def tables(request, data_root) -> str:
    """Return the input directory. Only the largest sample has enough values to make the sketches lossy."""
    if request.param == "large_like_a_cluster":
        request.getfixturevalue("like_a_cluster")
    return (
        f"{data_root}/sf0.1"
        if request.param.startswith("large")
        else request.getfixturevalue(request.param)
    )


def test_merged_sketches_count_overlapping_buyers_once(spark):
    def build_batch_sketches(first_customer_key: int):
        buyers_df = spark.range(first_customer_key, first_customer_key + 100).toDF(
            "customer_key"
        )
        return build_buyer_sketches(
            buyers_df.withColumns(
                {"territory_key": F.lit(1), "order_date": F.lit(date(2023, 1, 5))}
            )
        )

    total_df = estimate_distinct_buyers(
        build_batch_sketches(0).union(build_batch_sketches(60))
    ).where("level = 'total'")
    assert rows_of(total_df.select("line_count", "customers")) == [(200, 160)]
