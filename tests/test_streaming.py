"""Tests that streaming results match batch results regardless of arrival pattern or interruptions."""

import os
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from cupel.bronze.upload_checks import uploads_malformed_lines
from cupel.datasets import RETURNS, SALES
from cupel.silver.uploads import uploads_to_silver
from cupel.sources.batches import BatchFolder
from cupel.sources.tables import create_local_df
from cupel.streaming.files import bronze_stream, parquet_stream
from cupel.streaming.returns import read_return_pairs, stream_return_pairs
from cupel.streaming.sales import (
    stream_daily_country_revenue,
    stream_sales_dedup,
    stream_to_silver,
)
from cupel.streaming.uploads import (
    ACCEPTED,
    QUARANTINE,
    read_receipts,
    stream_upload_files,
    stream_upload_intake,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    interrupt_last_batch,
    rows_of,
    sale,
    write_bronze,
    write_sales_csv,
    write_text,
)


def run_with_simulated_crash(
    start_query: Callable[[], StreamingQuery], target: Path | str
) -> None:
    """Run the query, simulate a crash before its last batch is committed, and restart it."""
    start_query().awaitTermination()
    interrupt_last_batch(Path(target))
    start_query().awaitTermination()


def test_running_stream_discovers_new_year_folder(spark, silver, tmp_path):
    bronze = tmp_path / "bronze"
    bronze.mkdir()
    query = stream_to_silver(
        bronze_stream(spark, str(bronze), SALES), silver, every="100 milliseconds"
    )
    try:
        for year in (2023, 2024):
            write_sales_csv(tmp_path / "arriving" / "a.csv", sale(file_year=year))
            (tmp_path / "arriving").rename(bronze / f"Sales_{year}")
            # Wait twice: the first call may return on a file listing that started before the folder existed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(silver.read(SALES).select("file_year")) == [(2023,), (2024,)]


@pytest.mark.parametrize("job", [stream_sales_dedup, stream_daily_country_revenue])
def test_bronze_streaming_job_resumes_from_checkpoint(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    target = str(tmp_path / "target")
    bronze = write_bronze(
        tmp_path / "bronze", tables | {"raw_sales": tables["raw_sales"][:900]}
    )
    job(spark, bronze, target)
    write_sales_csv(tmp_path / "bronze/Sales_late/a.csv", *tables["raw_sales"][900:])
    assert rows_of(job(spark, bronze, target)) == rows_of(job(spark, bronze))


def test_return_matching_prunes_history_outside_time_window(spark, tmp_path):
    def append_and_process(sales: list, returns: list) -> None:
        streams = []
        for dataset, rows in ((RETURNS, returns), (SALES, sales)):
            create_local_df(spark, rows, dataset.schema).write.parquet(
                f"{tmp_path}/{dataset.name}", "append"
            )
            streams.append(
                parquet_stream(spark, f"{tmp_path}/{dataset.name}", dataset.schema)
            )
        stream_return_pairs(*streams, f"{tmp_path}/pairs").awaitTermination()

    append_and_process(
        [sale(exported_at=datetime(year, 6, 1)) for year in (2022, 2024)], []
    )
    # Corrupt the older sale's file so that any attempt to read it fails.
    min(tmp_path.glob("pairs/_history/sale/period-*/*/*.parquet")).write_text("spoiled")
    append_and_process([], [("6/9/2024", 1, 1, 1, "SO1", None, datetime(2024, 6, 9))])
    pairs_df = read_return_pairs(spark, f"{tmp_path}/pairs")
    assert rows_of(pairs_df.select("sale_exported_at")) == [(datetime(2024, 6, 1),)]


def test_csv_uploads_are_ingested_exactly_once_using_per_file_headers(
    spark, like_a_cluster, tmp_path
):
    landing_path = tmp_path / "inbox"
    target = str(tmp_path / "intake")
    # The malformed line and the headerless file are synthetic test data.
    files = {
        "a.csv": "order_quantity,Order_Number\r\n" + "2,SO1\r\n" * 9000 + '"broken\r\n',
        "store 7/b.csv": "order_number\nSO2",
        "c.csv": "SO3\nSO4\n",
    }
    for name, text in files.items():
        write_text(landing_path / name, text)
        run_with_simulated_crash(
            partial(stream_upload_files, spark, str(landing_path), target), target
        )

    receipts = [
        (url.rpartition("/")[2], *receipt)
        for url, *receipt in rows_of(read_receipts(spark, target))
    ]
    assert receipts == [
        ("a.csv", 9000, 1, "partial"),
        ("c.csv", 0, 2, "refused"),
        ("b.csv", 1, 0, "complete"),
    ]
    accepted_df = BatchFolder(spark, f"{target}/{ACCEPTED}").read(
        "order_number string, order_quantity int"
    )
    assert rows_of(accepted_df.groupBy(*accepted_df.columns).count()) == [
        ("TO1", 2, 9000),
        ("TO2", None, 1),
    ]
    rejected_df = BatchFolder(spark, f"{target}/{QUARANTINE}").read(
        "line_no bigint, reason string"
    )
    assert rows_of(rejected_df) == [
        (1, "no_header"),
        (2, "no_header"),
        (9002, "broken_quoting"),
    ]
