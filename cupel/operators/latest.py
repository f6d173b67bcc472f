"""Latest-row and top-k selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the other columns. Nulls rank lowest."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in key and name not in order_by),
    ]
    return top_k_per_key(
        df, key, [F.desc_nulls_last(name) for name in sort_cols], 1, "_place"
    ).drop("_place")


def top_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
