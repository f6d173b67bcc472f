"""Tests for distributed operators against plain Python results, using multi-partition data."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cupel.operators.graphs import connected_components, resolve_chains
from cupel.operators.latest import latest_rows, top_k_per_key
from cupel.operators.lookup import drop_matching, keep_matching, lookup_join
from cupel.operators.running import BLOCK_COLUMN, OrderedBlocks
from cupel.reports.baskets import basket_product_pairs
from cupel.sources.tables import create_local_df
from tests.helpers import get_physical_plan, rows_of, sale


def skewed_facts(spark):
    """Return a fact table where key 0 and the null key each account for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 3000, numPartitions=20).withColumn("key", key)


def test_lookup_join_broadcasts_small_dimension(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed_facts(spark), spark.range(9).toDF("key"), "key")
    )


def test_lookup_join_salts_hot_keys_for_large_dimension(spark, like_a_cluster):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(2000).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup_join(fact_df, dim_df, "key")
    assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key", "left"))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert all(
        len({partition for key, partition in key_partitions if key == hot_key}) > 2
        for hot_key in (0, None)
    )


@pytest.mark.parametrize(
    ("operator", "join_type"), [(keep_matching, "semi"), (drop_matching, "anti")]
)
def test_filtering_by_large_dimension_matches_semi_and_anti_joins(
    spark, like_a_cluster, operator, join_type
):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(2000).toDF("key")
    expected_df = fact_df.join(dim_df, "key", join_type).select(*fact_df.columns)
    assert rows_of(operator(fact_df, dim_df, "key")) == rows_of(expected_df)


def test_running_aggregates_span_blocks_of_large_group(spark, like_a_cluster):
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None] * 3 + ["a", "z"]
    rows = [(rng.choice(keys), pos, rng.choice([None, -5, 1, 9])) for pos in range(400)]
    blocks = OrderedBlocks.split(
        create_local_df(spark, rows, "key string, at int, value int"), ["key"], ["at"]
    )
    result = blocks.with_preceding(
        earlier=(F.sum, "value"), previous=(F.max, "at")
    ).with_following(next=(F.min, "at"))

    assert blocks.rows.where("key = 'hot'").select(BLOCK_COLUMN).distinct().count() > 1
    assert result.rows.count() == len(rows)
    for row in result.rows.collect():
        group = [(pos, value) for key, pos, value in rows if key == row.key]
        preceding_values = [
            value for pos, value in group if pos < row.at and value is not None
        ]
        assert row.earlier == (sum(preceding_values) if preceding_values else None)
        assert row.previous == max(
            (pos for pos, _ in group if pos < row.at), default=None
        )
        assert row.next == min((pos for pos, _ in group if pos > row.at), default=None)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_key(skewed_facts(spark), ["key"], [F.desc("id")], 2, "place")
    assert rows_of(top_df.where("key = 0")) == [(2994, 0, 2), (2997, 0, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert "row_number(), 1, Partial" in get_physical_plan(
        latest_rows(skewed_facts(spark), ["key"], ["id"])
    )


def test_finds_connected_components_too_large_for_one_task(spark, like_a_cluster):
    chain = range(600)
    star = range(1000, 1300)
    cycle = range(-40, -1)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (star[-1], node) for node in star
    ]
    edges += [(cycle[i], cycle[i - 1]) for i in range(len(cycle))] + [(5000, 5000)]
    random.Random(1).shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in rows_of(
        connected_components(create_local_df(spark, edges, "left int, right int"), 100)
    ):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        list(cycle),
        list(chain),
        list(star),
        [5000],
    ]


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, like_a_cluster):
    successors = {node: node + 1 for node in range(130)} | {
        130: None,
        200: 200,
        201: 202,
        202: 203,
        203: 202,
    }
    successors |= dict.fromkeys(range(300, 400), 64)
    expected = {node: (130, 130 - node) for node in range(131)} | dict.fromkeys(
        range(300, 400), (130, 67)
    )
    resolved_df = resolve_chains(
        create_local_df(spark, successors.items(), "node bigint, successor bigint")
    )
    assert rows_of(resolved_df) == [
        (node, *expected.get(node, (None, None))) for node in sorted(successors)
    ]


def test_salting_preserves_input_columns_named_like_internal_columns(
    spark, like_a_cluster
):
    colliding_columns = dict.fromkeys(
        ["_salt", "__salt", "_SALTS", "_matched"], F.lit("mine")
    )
    fact_df = (
        spark.range(300)
        .select((F.col("id") % 2).alias("key"))
        .withColumns(colliding_columns)
    )
    dim_df = spark.range(1).select(
        F.col("id").alias("key"), F.lit("theirs").alias("_key_hash")
    )
    values = ("mine",) * len(colliding_columns)
    assert (
        rows_of(lookup_join(fact_df, dim_df, "key"))
        == [(0, *values, "theirs")] * 150 + [(1, *values, None)] * 150
    )
    assert rows_of(keep_matching(fact_df, dim_df, "key")) == [(0, *values)] * 150
