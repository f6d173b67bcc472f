"""Column profiling: null counts, exact distinct counts and string anomalies."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS, PRODUCTS, RETURNS, SALES
from cupel.functions.numbers import total
from cupel.functions.text import column
from cupel.sources.tables import create_local_df, union_all


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per column of each table. Values aren't normalized, so an empty string isn't null.

    ``empty_count``, ``padded_count`` (leading or trailing space) and ``max_length`` apply only to strings.
    Each column is read once, and only its distinct values are shuffled and inspected.
    """
    column_metadata = [
        (table, name, data_type == "string")
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    metadata_df = create_local_df(
        spark, column_metadata, "table_name string, column_name string, is_text boolean"
    )
    value_counts_df = union_all(
        _value_counts(df).withColumn("table_name", F.lit(table))
        for table, df in tables.items()
    )

    text = F.col("text")
    count = F.col("count")
    is_text = F.max("is_text")
    # The union with the column metadata ensures that empty tables also appear in the output.
    return (
        value_counts_df.unionByName(metadata_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(F.col("is_null"), count)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.when(is_text, total(F.when(text == "", count))).alias("empty_count"),
            F.when(
                is_text, total(F.when(text.startswith(" ") | text.endswith(" "), count))
            ).alias("padded_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count rows per column and distinct value. Columns of the same type are unpivoted together to avoid casts."""
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(column(name))
    return union_all(
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select(
            "column_name",
            "count",
            F.col("value").isNull().alias("is_null"),
            (
                F.col("value") if data_type == "string" else F.lit(None).cast("string")
            ).alias("text"),
        )
        for data_type, columns in columns_by_type.items()
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw sales, returns, customers and products exports."""
    datasets = (SALES, RETURNS, CUSTOMERS, PRODUCTS)
    return profile_columns(
        spark,
        {dataset.table: dataset.source_rows(spark, data_dir) for dataset in datasets},
    )
