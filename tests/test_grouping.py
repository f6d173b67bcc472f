"""Tests for small-group aggregation, which scales with row count by adding tasks rather than increasing task size."""

import re

import pytest
from pyspark.sql import functions as F
from cupel.operators.grouping import aggregate_small_groups
from tests.helpers import get_physical_plan, rows_of, sale, settings


@pytest.mark.parametrize(
    ("rows_per_salt", "has_hot_keys"), [("100000", False), ("50", True)]
)
def test_aggregate_small_groups_matches_plain_group_by(
    spark, rows_per_salt, has_hot_keys
):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 6 END AS key"
    )
    measures = F.sum("id"), F.count_distinct(F.col("id") % 7)
    with settings(spark, {"spark.cupel.rowsPerSalt": rows_per_salt}):
        aggregated_df = aggregate_small_groups(df, ["key"], *measures)
    assert ("Union" in get_physical_plan(aggregated_df)) == has_hot_keys
    assert rows_of(aggregated_df) == rows_of(df.groupBy("key").agg(*measures))
