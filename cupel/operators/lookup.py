"""Skew-tolerant joins from a fact table to a dimension of any size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import column
from cupel.session import get_conf_bytes
from cupel.sources.tables import estimate_size_bytes

# Session config key and default for how many fact rows of a single key may go to one task.
ROWS_PER_SALT_CONF = "spark.cupel.rowsPerSalt", "100000"

# Only the most frequent keys are salted. Any key past this limit holds under 1/10,000 of the fact rows.
MAX_SALTED_KEYS = 10_000

# Rows sampled per salt to estimate key frequency. The estimate affects partitioning only, never the join result.
PROBES_PER_SALT = 100


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``dimension``, which must have at most one row per join key.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, and a first
    pass over the key columns detects hot keys. Their fact rows are spread over several salts and
    their dimension row is replicated for each salt. Null keys are salted like any other key.

    If ``facts`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``count_keys_in``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, "left")

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    )
    hot_keys = find_hot_keys(
        facts if count_keys_in is None else count_keys_in, key_hash
    )
    if not hot_keys:
        return facts.join(dimension, join_keys, "left")

    hash_col, salt_count_col, salt_col = (
        _unique_column_name(name, facts, dimension)
        for name in ("_key_hash", "_salts", "_salt")
    )

    def with_salt_count(rows: DataFrame) -> DataFrame:
        hot_key_array = F.from_json(F.lit(json.dumps(hot_keys)), "array<array<bigint>>")
        pairs = rows.sparkSession.range(1).select(F.explode(hot_key_array))
        salt_counts = pairs.selectExpr("col[0]", "int(col[1])").toDF(
            hash_col, salt_count_col
        )
        return rows.join(F.broadcast(salt_counts), key_hash == F.col(hash_col), "left")

    salt_count = F.coalesce(salt_count_col, F.lit(1))
    # Salt by input partition ID, which spreads even identical rows and is stable across task retries.
    salted_facts = with_salt_count(facts).withColumn(
        salt_col, F.spark_partition_id() % salt_count
    )
    replicated_dim = with_salt_count(dimension).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_facts.drop(hash_col, salt_count_col)
        .join(
            replicated_dim.drop(hash_col, salt_count_col),
            [*join_keys, salt_col],
            "left",
        )
        .drop(salt_col)
    )


def keep_matching(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Semi-join ``facts`` to ``dimension`` on ``key``, with the broadcast and skew handling of ``lookup_join``."""
    return _filter_by_match(facts, dimension, key, is_matched=True)


def drop_matching(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Anti-join ``facts`` to ``dimension`` on ``key``. This is the complement of ``keep_matching``."""
    return _filter_by_match(facts, dimension, key, is_matched=False)


def _filter_by_match(
    facts: DataFrame, dimension: DataFrame, key: str, is_matched: bool
) -> DataFrame:
    match_col = _unique_column_name("_matched", facts)
    joined = lookup_join(
        facts, dimension.select(key, F.lit(True).alias(match_col)), key
    )
    return joined.where(
        F.col(match_col) if is_matched else F.col(match_col).isNull()
    ).select(*map(column, facts.columns))


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with any column in ``dfs``."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def find_hot_keys(rows: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Detect hot keys from a sample of ``rows`` and return their (key hash, salt count) pairs."""
    rows_per_salt = int(rows.sparkSession.conf.get(*ROWS_PER_SALT_CONF))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples_per_salt = min(PROBES_PER_SALT, rows_per_salt)
    sample_counts = (
        rows.sample(samples_per_salt / rows_per_salt, seed=0).groupBy(key_hash).count()
    )
    hot_key_counts = (
        sample_counts.where(F.col("count") > samples_per_salt)
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    return [
        (hash_value, min(count // samples_per_salt + 1, 4 * num_partitions))
        for hash_value, count in hot_key_counts
    ]
