"""Reconciliation of silver data against the rows expected from bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.datasets import Dataset
from cupel.functions.numbers import total
from cupel.functions.text import column
from cupel.operators.multisets import count_row_occurrences
from cupel.silver.layer import SilverLayer


def reconcile(
    bronze: str, silver: SilverLayer, dataset: Dataset, report_by: Sequence[str] = ()
) -> DataFrame:
    """Compare the stored rows of both layers as multisets, grouping the results by ``report_by``.

    ``missing_rows`` counts expected occurrences absent from silver, and ``surplus_rows`` counts extra
    ones, such as duplicates left by rerunning an append.
    """
    expected_df = dataset.to_silver(dataset.bronze_rows(silver.spark, bronze))
    occurrences_df = count_row_occurrences(
        due=expected_df,
        held=silver.read(dataset).select(*map(column, expected_df.columns)),
    )
    count_diff = F.col("due") - F.col("held")
    return occurrences_df.groupBy(*report_by).agg(
        total("due").alias("bronze_rows"),
        total("held").alias("silver_rows"),
        total(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        total(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        (F.count_if(count_diff != 0) == 0).alias("in_balance"),
    )
