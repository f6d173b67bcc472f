"""Load datasets into their silver folders. Each load is a single pass over its input, with no shuffle."""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import DATASETS, SERVED_DATASETS, Dataset
from cupel.functions.dates import is_unreadable_date
from cupel.functions.text import column
from cupel.operators.lookup import lookup_join
from cupel.session import run_concurrently
from cupel.sources import storage
from cupel.sources.csv_files import csv_errors_explained
from cupel.sources.scratch import scratch_folder
from cupel.sources.table_folders import (
    Commit,
    OpenFolder,
    TableFolder,
    WriteMode,
    conform_to_schema,
)
from cupel.sources.tables import create_local_df, list_source_files

log = logging.getLogger(__name__)

# Returns a dataset's rows in the source schema, whether read from bronze, a table or elsewhere.
RowSource = Callable[[Dataset], DataFrame]

CUSTOMER_KEY = "customer_key"
PURGED_ACCOUNTS = "purged_accounts"

_RELEASE_MARKER_PREFIX = "_release-"

# Columns added by maintenance jobs: a compacted row's occurrence count, and the partition column for sales.
COPIES = "copies"
ORDER_YEAR = "order_year"

REPORT_SCHEMA = (
    "dataset string, bronze_rows bigint, silver_rows bigint, added_columns string, "
    "recoded_rows bigint, unreadable_dates bigint"
)


class LoadReport(NamedTuple):
    """Metrics for one load. ``recoded_rows`` counts rows in which a non-date value was changed in place."""

    rows: int
    added_columns: list[str]
    recoded_rows: int
    unreadable_dates: int


class SilverLayer:
    """The silver layer, with one folder per dataset under ``root``, which defaults to a new scratch folder.

    New datasets are stored as snapshots or, with ``open_folders``, as plain Parquet folders for other
    engines. Existing datasets keep their storage format, and plain Parquet from external writers is adopted.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, open_folders: bool = False
    ):
        self.spark = spark
        self.root = root or scratch_folder(spark, "silver")
        self._open_folders = open_folders

    def folder(self, name: str) -> TableFolder:
        """Return the folder for dataset ``name``, used by both writers and views."""
        folder = TableFolder(self.spark, storage.join(self.root, name))
        is_plain_parquet = OpenFolder.lies_at(folder) or (
            self._open_folders and folder.next_number() == 1
        )
        return OpenFolder(self.spark, folder.root) if is_plain_parquet else folder

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the current contents of ``dataset``."""
        return self.folder(dataset.name).read()

    def load(
        self, dataset: Dataset, rows: DataFrame, mode: WriteMode = "replace", **options
    ) -> LoadReport:
        """Transform and write source ``rows``. Unparseable dates are set to null and counted."""
        report, commit = self.prepare(dataset, rows, mode, **options)
        commit()
        return report

    def prepare(
        self,
        dataset: Dataset,
        rows: DataFrame,
        mode: WriteMode,
        *,
        by_year: bool = False,
        same_columns: bool = False,
        further: dict[str, Column] | None = None,
        sources: Sequence[str] = (),
    ) -> tuple[LoadReport, Commit]:
        """Stage the files for a ``load`` without committing them, adding any extra columns in ``further``.

        Sales loaded with ``by_year`` are partitioned by order year, and later loads keep that partitioning.
        An append conforms to the existing schema, as does an overwrite with ``same_columns``.
        ``sources`` lists the files to record as loaded and defaults to the input files of ``rows``.
        """
        folder = self.folder(dataset.name)
        observation = Observation()
        silver_df = _to_silver_with_metrics(
            dataset, self.without_purged(dataset, rows), observation
        )
        added_columns = silver_df.columns[len(rows.columns) :]
        partition_by = [ORDER_YEAR] if by_year else []
        silver_df = silver_df.withColumns(further) if further else silver_df
        if folder.exists():
            layout = folder.layout()
            partition_by = partition_by or layout.partition_by
            if mode == "append" or same_columns:
                is_compacted = (
                    COPIES in layout.schema.names and COPIES not in silver_df.columns
                )
                silver_df = conform_to_schema(
                    (
                        silver_df.withColumn(COPIES, F.lit(1))
                        if is_compacted
                        else silver_df
                    ),
                    layout.schema,
                )
        if ORDER_YEAR in partition_by:
            silver_df = silver_df.withColumn(ORDER_YEAR, F.year("order_date"))
        with csv_errors_explained():
            commit = folder.prepare(
                silver_df, mode, partition_by, sources or list_source_files(rows)
            )
        report = LoadReport(added_columns=added_columns, **observation.get)
        log.info("silver %s (%s): %s", dataset.name, mode, report)
        return report, commit

    def without_purged(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        """Apply the purge policy of ``dataset`` to ``rows``, so that later loads can't restore a purged account."""
        if (
            dataset.on_purge is None
            or not (purged_folder := self.folder(PURGED_ACCOUNTS)).exists()
        ):
            return rows
        flagged_df = lookup_join(
            rows,
            purged_folder.read().select(CUSTOMER_KEY, F.lit(True).alias("_purged")),
            CUSTOMER_KEY,
        )
        is_not_purged = F.col("_purged").isNull()
        if dataset.on_purge == "remove":
            return flagged_df.where(is_not_purged).select(*map(column, rows.columns))
        return flagged_df.withColumn(
            CUSTOMER_KEY, F.when(is_not_purged, F.col(CUSTOMER_KEY))
        ).select(*map(column, rows.columns))

    def record_release(self, snapshots: dict[str, int]) -> None:
        """Atomically commit the fully written ``snapshots`` of several datasets as one release."""
        release_no = (
            len(storage.numbered(self.spark, self.root, _RELEASE_MARKER_PREFIX)) + 1
        )
        storage.write_text(
            self.spark,
            storage.join(self.root, f"{_RELEASE_MARKER_PREFIX}{release_no}"),
            json.dumps(snapshots),
        )

    def current_snapshots(self, names: Iterable[str]) -> dict[str, int]:
        """Publish the snapshots of the latest recorded release, then return each dataset's current snapshot number."""
        for release_no in storage.numbered(
            self.spark, self.root, _RELEASE_MARKER_PREFIX
        )[-1:]:
            snapshots = json.loads(
                storage.read_text(
                    self.spark,
                    storage.join(self.root, f"{_RELEASE_MARKER_PREFIX}{release_no}"),
                )
            )
            for name, snapshot in snapshots.items():
                if storage.exists(
                    self.spark, (folder := self.folder(name)).path(snapshot)
                ):
                    folder.publish(snapshot)
        return {name: self.folder(name).current_number() for name in names}

    def load_tables(
        self, data_dir: str, datasets: Sequence[Dataset] = SERVED_DATASETS
    ) -> None:
        """Overwrite ``datasets`` with their source rows from ``data_dir``."""
        run_concurrently(
            self.spark,
            lambda dataset: self.load(
                dataset, dataset.source_rows(self.spark, data_dir)
            ),
            datasets,
        )

    def build(
        self, read_source: RowSource, datasets: Sequence[Dataset], mode: WriteMode
    ) -> DataFrame:
        """Load the served ``datasets`` concurrently, only count the others, and return a report row for each.

        Commits are deferred until all datasets are staged, so a failed load leaves silver unchanged.
        """

        def stage_dataset(dataset: Dataset) -> Callable[[], tuple]:
            if not dataset.served:
                source_count = read_source(dataset).count()
                return lambda: (dataset.name, source_count, None, "", 0, 0)
            existing_count = (
                self.read(dataset).count()
                if mode == "append" and self.folder(dataset.name).exists()
                else 0
            )
            (row_count, added_columns, *quality_metrics), commit = self.prepare(
                dataset, read_source(dataset), mode
            )

            def commit_and_report() -> tuple:
                commit()
                return (
                    dataset.name,
                    row_count,
                    existing_count + row_count,
                    ",".join(added_columns),
                    *quality_metrics,
                )

            return commit_and_report

        with csv_errors_explained():
            finalizers = run_concurrently(self.spark, stage_dataset, datasets)
        return create_local_df(
            self.spark, [finalize() for finalize in finalizers], REPORT_SCHEMA
        )


def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    mode: WriteMode = "append",
    datasets: Sequence[Dataset] = DATASETS,
    open_folders: bool = False,
) -> DataFrame:
    """Run the full bronze-to-silver load. It reads all of bronze, so rerunning in append mode duplicates rows."""
    layer = SilverLayer(spark, silver, open_folders)
    return layer.build(
        lambda dataset: dataset.bronze_rows(spark, bronze), datasets, mode
    )


def _to_silver_with_metrics(
    dataset: Dataset, rows: DataFrame, observation: Observation
) -> DataFrame:
    """Transform ``rows`` like ``dataset.to_silver``, collecting the ``LoadReport`` metrics in the same pass."""
    derived_columns = dataset.derive()
    non_date_columns = {name.lower() for name in rows.columns} - {
        name.lower() for name in dataset.dates
    }
    invalid_date_flags = [
        is_unreadable_date(column(name), dataset.date_format)
        for name in dataset.date_text_columns(rows)
    ]
    recoded_flags = [
        ~column(name).eqNullSafe(expr)
        for name, expr in derived_columns.items()
        if name.lower() in non_date_columns
    ]

    typed_df = rows.withColumns(
        {**dataset.typed_columns(rows), "_unreadable": _count_true(invalid_date_flags)}
    )
    silver_df = typed_df.withColumns(
        {**derived_columns, "_recoded": _count_true(recoded_flags)}
    )
    return silver_df.observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(F.col("_recoded") > 0).alias("recoded_rows"),
        F.zeroifnull(F.sum("_unreadable")).alias("unreadable_dates"),
    ).drop("_unreadable", "_recoded")


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
