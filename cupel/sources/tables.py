"""Helpers for reading Parquet source tables and building small DataFrames of job results."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources import storage


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table: the file or folder ``<name>.parquet`` in ``data_dir``."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the source table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schema)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing ``schema`` avoids the Spark job that infers it from a file footer."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def read_parquet_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files or folders without expanding globs. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*map(storage.literal, paths))
        if paths
        else create_local_df(spark, [], schema)
    )


def list_source_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths of ``df``."""
    return sorted(map(storage.from_uri, df.inputFiles()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, based on its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame that can be collected without running Spark tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per input task."""
    return df.hint("rebalance")
