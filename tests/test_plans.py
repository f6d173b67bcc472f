"""End-to-end load tests: reruns, restarts, and refreshes during concurrent queries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.datasets import CALENDAR, RETURNS, SALES, SERVED_DATASETS, Dataset
from cupel.errors import HeaderMismatchError
from cupel.plans.releases import publish_release, enable_release_views
from cupel.plans.resumable_load import LoadProgress, build_progress_report, resume_load
from cupel.sources.tables import create_local_df
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    get_parquet_mtimes,
    get_physical_plan,
    rows_of,
    sale,
    create_sales_df,
    write_bronze,
    write_text,
)


class InterruptBeforeRecordingReturns(LoadProgress):
    def record_finish(self, dataset: Dataset, run: int) -> None:
        if dataset is RETURNS:
            raise InterruptedError
        super().record_finish(dataset, run)


def test_resume_load_reprocesses_only_unfinished_datasets(
    spark, silver, gold, tmp_path
):
    tables = generate_edge_case_tables()
    progress_path = str(tmp_path / "progress")
    bronze = write_bronze(tmp_path / "bronze", tables)
    with pytest.raises(InterruptedError):
        resume_load(
            bronze, silver, gold, InterruptBeforeRecordingReturns(spark, progress_path)
        )
    assert not spark.catalog.tableExists(gold.identifier("calendar"))
    mtimes_before = get_parquet_mtimes(silver.folder("customers").root)

    assert resume_load(bronze, silver, gold, LoadProgress(spark, progress_path)) == [
        "returns",
        "territories",
        "sales",
    ]
    assert resume_load(bronze, silver, gold, LoadProgress(spark, progress_path)) == []
    assert get_parquet_mtimes(silver.folder("customers").root) == mtimes_before
    runs = [(1, 1)] * 4 + [(2, 2), (2, 1), (2, 1)]
    assert build_progress_report(
        gold, LoadProgress(spark, progress_path)
    ).collect() == [
        (dataset.name, *run, len(tables[dataset.table]))
        for dataset, run in zip(SERVED_DATASETS, runs, strict=True)
    ]


RELEASE_DATASETS = (CALENDAR, SALES)


def make_release_source(spark, row_count: int):
    """Return a source function that maps each dataset to a DataFrame of ``row_count`` rows."""
    calendar_df = create_local_df(spark, [("1/1/2023",)] * row_count, CALENDAR.schema)
    return {
        CALENDAR: calendar_df,
        SALES: create_sales_df(spark, *[sale()] * row_count),
    }.get


def test_publish_release_is_atomic_for_concurrent_queries(spark, silver, gold):
    silver.build(make_release_source(spark, 1), RELEASE_DATASETS, "replace")
    enable_release_views(silver, gold, RELEASE_DATASETS)
    # Reference the views repeatedly so query analysis takes long enough to overlap with a release switch.
    query = " UNION ALL ".join(
        [
            f"SELECT '{dataset.name}' FROM {gold.name}.{dataset.name}"
            for dataset in RELEASE_DATASETS
        ]
        * 6
    )

    def query_until_done(future) -> list:
        results = []
        while not future.done():
            results.append(
                rows_of(
                    spark.sql(query)
                    .toDF("view")
                    .groupBy("view")
                    .count()
                    .select("count")
                )
            )
        return results

    with ThreadPoolExecutor(4) as pool:
        sizes = range(2, 9)
        publish_future = pool.submit(
            lambda: [
                publish_release(
                    make_release_source(spark, n), silver, gold, RELEASE_DATASETS
                )
                for n in sizes
            ]
        )
        observed = [
            counts
            for results in list(pool.map(query_until_done, [publish_future] * 3))
            for counts in results
        ]
    publish_future.result()
    assert all(
        calendar_count == sales_count for calendar_count, sales_count in observed
    )
    assert len({calendar_count for calendar_count, _ in observed}) > 1
    assert gold.read("sales").count() == silver.read(SALES).count() == 8
    assert (
        "= 8)" in get_physical_plan(gold.read("sales")).partition("PartitionFilters")[2]
    )


def test_failed_release_is_not_visible_to_readers(spark, silver, gold):
    silver.build(make_release_source(spark, 1), RELEASE_DATASETS, "replace")
    enable_release_views(silver, gold, RELEASE_DATASETS)

    def failing_source(dataset: Dataset):
        if dataset is SALES:
            raise HeaderMismatchError
        return make_release_source(spark, 2)(dataset)

    with pytest.raises(HeaderMismatchError):
        publish_release(failing_source, silver, gold, RELEASE_DATASETS)
    assert gold.read("calendar").count() == silver.read(CALENDAR).count() == 1
