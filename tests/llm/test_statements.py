"""Tests that corpus jobs expressible in SQL return exactly the results of their SQL specifications."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.llm.queries import (
    benchmark_contamination,
    near_duplicate_groups,
    repeated_passages,
)
from cupel.specifications import load_specification
from tests.helpers import sort_nulls_first, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(params=["sample", "awkward"])
def tables(request, tmp_path):
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    passage = generate_prose(Random(0), 60)
    other_passage = generate_prose(Random(1), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage.upper(),
        f"{other_passage}\n{passage}",
        f"{passage} x",
        other_passage,
        other_passage,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 21, 22, 22, 19]
    benchmark_items = {
        "item_id": [9, 10, 10, None, 11, 12],
        "text": [passage[30:150], "X", "X", other_passage[:40], None, "?"],
    }
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(pa.table(benchmark_items), tmp_path / "benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", [repeated_passages, benchmark_contamination, near_duplicate_groups]
)
def test_job_matches_sql_specification(spark, tables, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    actual = job(spark, tables)
    expected = connection.sql(load_specification(job))
    assert actual.columns == expected.columns
    assert rows_of(actual) == sort_nulls_first(expected.fetchall())
