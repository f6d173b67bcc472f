"""Helpers for comparing results and building test rows and files."""

import csv
import io
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.datasets import DATASETS, SALES, Dataset
from cupel.sources.tables import create_local_df

# Exercise large-data code paths on small inputs: no broadcast joins, many input splits and many ordered blocks.
# The time zone and ANSI mode also differ from the defaults, because results must not depend on them.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.shuffle.partitions": "5",
    "spark.cupel.rowsPerSalt": "10",
    "spark.cupel.mergedBatches": "2",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}

# Maps each served dataset to the shared SQL CTE that defines it.
SILVER_CTE_NAMES = {
    "calendar": "silver_calendar",
    "customers": "silver_customers",
    "products": "silver_products",
    "returns": "silver_returns",
    "sales": "silver_sales",
    "subcat": "silver_subcategories",
    "territories": "silver_territories",
}

_DEFAULT_SALE = {
    "order_number": "SO1",
    "order_line_item": 1,
    "order_date": "1/2/2023",
    "stock_date": "1/1/2023",
    "product_key": 1,
    "customer_key": 1,
    "territory_key": 1,
    "order_quantity": 1,
    "file_year": 2023,
    "exported_at": datetime(2023, 1, 2, 20),
}


def sale(**values) -> tuple:
    """Build a source sales row, overriding the defaults with ``values``."""
    return tuple((_DEFAULT_SALE | values).values())


def create_sales_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from source sales rows."""
    return create_local_df(spark, rows, SALES.schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows of ``frame`` as tuples in a deterministic order."""
    return sort_nulls_first(frame.collect())


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def write_text(path: Path, text: str) -> None:
    """Write ``text`` without newline translation, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_csv(path: Path, records: Iterable[tuple], line_end: str = "\n") -> None:
    """Write ``records`` with the standard library's CSV writer."""
    csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(records)
    write_text(path, buffer.getvalue())


def write_sales_csv(path: Path, *rows: tuple) -> None:
    """Write a sales CSV file with a header row."""
    write_csv(path, [_header(SALES), *rows])


def write_bronze(bronze_root: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write one CSV file per dataset to its bronze directory."""
    for dataset in DATASETS:
        dataset_dir = bronze_root / dataset.bronze_folder.replace("*", "all")
        write_csv(
            dataset_dir / "export.csv", [_header(dataset), *tables[dataset.table]]
        )
    return str(bronze_root)


def interrupt_last_batch(target: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = target / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan of ``frame``."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _header(dataset: Dataset) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(dataset.schema).names)
