"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def is_held_out(row_id: Column) -> Column:
    """Return whether a row is in the 20% holdout set, which is used for evaluation and never for training."""
    return F.crc32(row_id.cast("string")) % 5 == 0


def hash_to_uniform(*key_columns: str) -> Column:
    """Hash ``key_columns`` to a uniform value between 0 and 1, so that task retries produce the same value."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def compute_oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction that yields at least ``sample_size`` of ``total_rows`` with high probability."""
    return (1.25 * sample_size + 100) / max(total_rows, 1)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows, choosing those with the lowest hash values.

    Rows are pre-filtered within each partition, so the final task receives about ``limit`` rows for any input size.
    """
    distinct_df = df.distinct()
    sample_key = hash_to_uniform(*df.columns)
    return (
        distinct_df.where(
            sample_key < compute_oversampling_fraction(limit, distinct_df.count())
        )
        .orderBy(sample_key, *df.columns)
        .limit(limit)
    )
