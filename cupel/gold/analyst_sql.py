"""Run ad hoc analyst SQL against the gold views."""

import re
from collections.abc import Mapping
from datetime import date
from importlib import resources
from typing import Any, Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import CupelError
from cupel.gold.views import GoldSchema
from cupel.session import run_concurrently
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.csv_files import csv_writer
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import union_all

SALES_IN_PERIOD_SQL = """
    SELECT order_number, order_line_item, order_date, stock_date, product_key, order_quantity, multiply
    FROM IDENTIFIER(:sales)
    WHERE order_date BETWEEN :first_day AND :last_day
"""


class QueryExportResult(NamedTuple):
    """Outcome of a query export: the output path on success, or the error message on failure."""

    statement: str
    path: str | None
    error: str | None


def run_query(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single query with named ``parameters``.

    The statement is wrapped in parentheses, where only queries parse, so DML and DDL are rejected.
    """
    return spark.sql(
        f"(\n{statement.strip().removesuffix(';')}\n)", args=dict(parameters or {})
    )


def query_sales_in_period(
    gold: GoldSchema, start_date: date, end_date: date
) -> DataFrame:
    """Return the order lines in an inclusive date range, using Parquet predicate pushdown and column pruning."""
    parameters = {
        "sales": gold.identifier("sales"),
        "first_day": start_date,
        "last_day": end_date,
    }
    return run_query(gold.spark, SALES_IN_PERIOD_SQL, parameters)


def export_query_results(
    spark: SparkSession,
    statements: Mapping[str, str],
    output_dir: str,
    file_format: Literal["parquet", "csv"] = "parquet",
) -> list[QueryExportResult]:
    """Run named queries concurrently and write each result to its own folder under ``output_dir``.

    A failed query reports its error, keeps its previous output and doesn't stop the others.
    """
    if invalid_names := [
        name for name in statements if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name)
    ]:
        raise ValueError(
            f"statement names become folder names, which these can't be: {invalid_names}"
        )

    def export_query(name: str) -> QueryExportResult:
        try:
            result_df = run_query(spark, statements[name])
            with SnapshotFolder(spark, storage.join(output_dir, name)).draft() as path:
                (
                    csv_writer(result_df)
                    if file_format == "csv"
                    else result_df.write.format(file_format)
                ).save(path)
        except (PySparkException, Py4JJavaError) as error:
            return QueryExportResult(name, None, str(error).strip())
        return QueryExportResult(name, path, None)

    return run_concurrently(spark, export_query, statements)


def load_builtin_queries() -> dict[str, str]:
    """Load the analyst queries bundled with the library, keyed by name."""
    files = sorted(
        (resources.files(__package__) / "statements").iterdir(),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, statements: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish the tables in ``data_dir`` as gold views, run analyst queries, and return each result row as JSON."""
    silver = SilverLayer(spark)
    silver.load_tables(data_dir)
    GoldSchema(spark).publish(silver)
    export_results = export_query_results(
        spark, statements or load_builtin_queries(), scratch_folder(spark, "outbox")
    )
    if failures := [f"{name}: {error}" for name, _, error in export_results if error]:
        raise CupelError("\n".join(failures))
    return union_all(
        spark.read.parquet(path).select(
            F.lit(name).alias("statement"), F.to_json(F.struct("*")).alias("row_json")
        )
        for name, path, _ in export_results
    )
