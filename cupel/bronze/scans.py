"""Profile the schemas and contents of bronze folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import DATASETS, Dataset
from cupel.session import run_concurrently
from cupel.sources import storage
from cupel.sources.csv_files import read_csv
from cupel.sources.lines import read_lines
from cupel.sources.tables import create_local_df


def compare_inferred_types(
    spark: SparkSession, bronze: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return each bronze column's type as inferred by Spark from a full scan, and its declared type, if any.

    Use this to draft the schema for a new source or to detect schema drift.
    """

    def compare_dataset_types(dataset: Dataset) -> list[tuple]:
        inferred_types = read_csv(
            spark, [dataset.bronze_pattern(bronze)], infer_types=True
        ).dtypes
        declared_types = (
            {name.lower(): dtype for name, dtype in dataset.no_rows(spark).dtypes}
            if dataset.schema
            else {}
        )
        return [
            (dataset.name, name, dtype, declared_types.get(name.lower()))
            for name, dtype in inferred_types
        ]

    type_rows = [
        row
        for rows in run_concurrently(spark, compare_dataset_types, datasets)
        for row in rows
    ]
    return create_local_df(
        spark,
        type_rows,
        "dataset string, column_name string, inferred_type string, declared_type string",
    )


def summarize_folders(spark: SparkSession, bronze: str, prefix: str) -> DataFrame:
    """Summarize what each folder starting with ``prefix`` would contribute to a consolidated read.

    Returns one row per folder with the number of files, files without a '.csv' extension, and
    data lines (non-empty lines after the first line of each file).
    """
    lines_df = read_lines(spark, [storage.literal(storage.join(bronze, prefix)) + "*"])
    non_empty = (F.col("text") != "").cast("int")
    header_non_empty = F.min_by(
        non_empty, F.when(F.col("split_start") == 0, F.col("position"))
    )
    files_df = lines_df.groupBy("file_path").agg(
        (F.sum(non_empty) - header_non_empty).alias("data_lines")
    )
    folder = F.element_at(F.split("file_path", "/"), -2)
    return files_df.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.count_if(~F.col("file_path").endswith(".csv")).alias("odd_endings"),
        F.sum("data_lines").alias("data_lines"),
    )
