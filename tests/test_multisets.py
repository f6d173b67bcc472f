"""Tests for row-by-row comparison of stored datasets."""

from collections import Counter

import pytest

from cupel.operators.multisets import diff_by_position
from cupel.sources.scratch import materialize
from cupel.sources.tables import create_local_df
from tests.helpers import rows_of, started_jobs

SCHEMA = "`a.b` int, text string"
ROWS = [(1, "a"), (1, "a"), (None, None), (2, "")]


@pytest.mark.parametrize(
    ("other", "pairs"),
    [(ROWS, 4), ([*ROWS[:3], (2, None)], 3), (ROWS[::-1], 0), (ROWS[1:], 0), ([], 0)],
    ids=["equal", "changed", "reordered", "shorter", "empty"],
)
def test_diff_by_position_preserves_multiset_differences(spark, other, pairs):
    left_df, right_df = (
        materialize(create_local_df(spark, rows, SCHEMA).coalesce(1), "rows")
        for rows in (ROWS, other)
    )
    match_count, *unmatched_dfs = diff_by_position(left_df, right_df)
    left, right = (Counter(rows_of(df)) for df in unmatched_dfs)

    assert (match_count, match_count + left.total(), match_count + right.total()) == (
        pairs,
        len(ROWS),
        len(other),
    )
    assert (left - right, right - left) == (
        Counter(ROWS) - Counter(other),
        Counter(other) - Counter(ROWS),
    )


# The invalid UTF-8 is synthetic test data.
@pytest.mark.parametrize(
    "values",
    [("string(X'FE')", "string(X'FF')"), ("DATE'1582-10-06'", "DATE'1582-10-07'")],
)
def test_diff_distinguishes_values_that_collide_in_java(spark, values):
    dfs = [spark.range(1).selectExpr(f"{value} AS value") for value in values]
    match_count, *unmatched_dfs = diff_by_position(*dfs)
    assert match_count == 0
    assert all(
        df.exceptAll(unmatched_df).isEmpty()
        for df, unmatched_df in zip(dfs, unmatched_dfs, strict=True)
    )


@pytest.mark.parametrize("rows", [ROWS * 5, []], ids=["nulls_and_repeats", "empty"])
def test_diff_compares_folder_and_its_view_in_one_job(spark, gold, tmp_path, rows):
    create_local_df(spark, rows, SCHEMA).repartition(3).write.parquet(
        folder := str(tmp_path / "rows")
    )
    gold.serve_folder("rows", folder)
    dfs = spark.read.parquet(folder, recursiveFileLookup=True), gold.read("rows")
    with started_jobs(spark) as jobs:
        match_count, *unmatched_dfs = diff_by_position(*dfs)
        assert (match_count, *map(rows_of, unmatched_dfs)) == (len(rows), [], [])
    assert len(jobs) == 1


def test_diff_detects_transformed_or_filtered_view_of_same_files(spark):
    stored_df = materialize(create_local_df(spark, ROWS, SCHEMA).coalesce(1), "rows")
    match_count, *unmatched_dfs = diff_by_position(
        stored_df, stored_df.selectExpr("`a.b`", "nullif(text, '') AS text")
    )
    assert (match_count, *map(rows_of, unmatched_dfs)) == (3, [(2, "")], [(2, None)])
    match_count, *unmatched_dfs = diff_by_position(
        stored_df, stored_df.where("text = 'a'")
    )
    assert (match_count, *map(rows_of, unmatched_dfs)) == (
        0,
        rows_of(stored_df),
        ROWS[:2],
    )
