"""Multiset comparison of datasets that have no key and may contain duplicate rows."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cupel.functions.text import column, quote_name
from cupel.sources.scratch import materialize
from cupel.sources.tables import union_all

# Java types can't represent invalid UTF-8 or dates that Java's calendar skips, so encode these columns before zipping.
_ENCODE_TEMPLATES = {
    "string": "binary({})",
    "date": "unix_date({})",
    "timestamp": "unix_micros({})",
}
_DECODE_TEMPLATES = {
    "string": "string({})",
    "date": "date_from_unix_date({})",
    "timestamp": "timestamp_micros({})",
}


def count_row_occurrences(**datasets: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per dataset, in a column named after the dataset. Nulls compare equal.

    A single aggregation combines duplicates before the shuffle and avoids the fan-out of a join.
    """
    rows = union_all(
        df.withColumn("_held_by", F.lit(index))
        for index, df in enumerate(datasets.values())
    )
    counts = [
        F.count_if(F.col("_held_by") == index).alias(name)
        for index, name in enumerate(datasets)
    ]
    return rows.groupBy(*map(column, rows.drop("_held_by").columns)).agg(*counts)


def diff_by_position(
    left: DataFrame, right: DataFrame
) -> tuple[int, DataFrame, DataFrame]:
    """Compare two file scans by row position, returning the match count and each side's mismatched rows.

    Every value is compared without a shuffle. The remaining rows have the same multiset difference as the inputs,
    so only they need ``count_row_occurrences``. Scans with different partitioning or nested columns are returned as is.

    Parquet scans with identical file splits are read once. All others need an extra pass to count rows per partition.
    """
    if left.dtypes != right.dtypes or not all(
        isinstance(field.dataType, AtomicType) for field in left.schema
    ):
        return 0, left, right
    # Zip in the JVM to avoid serializing rows to Python.
    spark = left.sparkSession
    java_dfs = [
        _convert_columns(df, left, _ENCODE_TEMPLATES)._jdf for df in (left, right)
    ]
    left_rdd, right_rdd = (java_df.javaRDD() for java_df in java_dfs)
    if left_rdd.getNumPartitions() != right_rdd.getNumPartitions():
        return 0, left, right
    has_same_splits = all(map(_is_parquet_scan, (left, right))) and _get_file_splits(
        left_rdd
    ) == _get_file_splits(right_rdd)
    if not has_same_splits and _count_rows_per_partition(
        left
    ) != _count_rows_per_partition(right):
        return 0, left, right

    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    encoder = encoders.tuple(*(encoders.row(java_df.schema()) for java_df in java_dfs))
    pairs = DataFrame(
        spark._jsparkSession.createDataset(left_rdd.zip(right_rdd).rdd(), encoder),
        spark,
    )
    observation = Observation()
    # Null out equal pairs first, so that only mismatched values pass through the observation.
    compared = pairs.selectExpr("if(_1 <=> _2, NULL, struct(_1, _2)) AS pair")
    compared = compared.observe(
        observation, F.count("*").alias("all"), F.count("pair").alias("unequal")
    )
    materialized = materialize(
        compared.where("pair IS NOT NULL").select("pair.*"), "unequal-pairs"
    )
    counts = observation.get
    mismatches = materialized if counts["unequal"] else materialized.limit(0)
    mismatched_dfs = (
        _convert_columns(mismatches.select(f"{side}.*"), left, _DECODE_TEMPLATES)
        for side in mismatches.columns
    )
    return counts["all"] - counts["unequal"], *mismatched_dfs


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a Parquet scan with only projections, so it has exactly one row per source row."""
    plan = rows._jdf.queryExecution().sparkPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName().startswith("Scan parquet")


def _get_file_splits(scan_rdd: JavaObject) -> list[list[str]]:
    """Return the paths and byte ranges read by each partition of ``scan_rdd``, without triggering a Spark job."""
    return [
        [split.toString() for split in partition.files()]
        for partition in scan_rdd.partitions()
    ]


def _count_rows_per_partition(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy(F.spark_partition_id()).count().collect())


def _convert_columns(
    rows: DataFrame, reference_df: DataFrame, templates: dict[str, str]
) -> DataFrame:
    """Convert each column of ``rows`` using the SQL template for its type in ``reference_df``, if there is one."""
    dtypes = {quote_name(name): dtype for name, dtype in reference_df.dtypes}
    return rows.selectExpr(
        *(
            f"{templates.get(dtype, '{}').format(name)} AS {name}"
            for name, dtype in dtypes.items()
        )
    )
