"""Aggregation by high-cardinality keys with few rows each, such as orders."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.lookup import find_hot_keys

# Session config key and default for the target number of rows per aggregation task.
ROWS_PER_TASK_CONF = "spark.cupel.rowsPerTask", "250000"


def aggregate_small_groups(
    rows: DataFrame,
    key: Sequence[str],
    *agg_exprs: Column,
    row_count: int | None = None,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*key).agg(*agg_exprs)`` over materialized ``rows`` with bounded memory per task.

    Map-side aggregation saves little for small groups and holds nearly a whole split in memory, so the rows are
    first repartitioned according to their count. Only hot keys are partially aggregated before the shuffle.

    Pass ``row_count`` to skip the count. If only a subset of rows can cause skew, pass it as ``count_keys_in``.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*key)
    row_count = rows.count() if row_count is None else row_count
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / int(spark.conf.get(*ROWS_PER_TASK_CONF))),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*agg_exprs)

    if not (
        hot_keys := find_hot_keys(
            rows if count_keys_in is None else count_keys_in, key_hash
        )
    ):
        return aggregate(rows.repartition(num_partitions, *key))
    is_hot = key_hash.isin([hash_value for hash_value, _ in hot_keys])
    return aggregate(rows.where(~is_hot).repartition(num_partitions, *key)).union(
        aggregate(rows.where(is_hot))
    )
