"""Market basket analysis: products that are ordered together.

Pair generation uses a block self-join with bounded block size. A typical order fits in one block; a
large order is split into several, and its block pairs are spread across tasks. Prefix filtering
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006)
skips most pairs of a large order: if two products share three baskets, at least one is outside both
products' two largest. Those two are deferred and counted only for candidate pairs found without them.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.facts import has_order_number
from cupel.operators.latest import top_k_per_key
from cupel.operators.lookup import drop_matching, can_broadcast, lookup_join
from cupel.sources.scratch import materialize

MIN_BASKETS = 3
PRODUCTS_PER_BLOCK = 256

PAIR_KEY = ["product_a", "product_b"]


def basket_product_pairs(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = MIN_BASKETS,
    block_products: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return product pairs that share at least ``min_baskets`` orders, with lift and confidence in both directions."""
    sales = SALES.source_rows(spark, data_dir).where(
        has_order_number() & F.col("product_key").isNotNull()
    )
    items = materialize(
        sales.select("order_number", "product_key")
        .distinct()
        .toDF("basket", "product"),
        "baskets",
    )
    support = materialize(items.groupBy("product").count(), "product-baskets")
    observation = Observation()
    basket_sizes = (
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .observe(observation, F.count("*").alias("count"))
    )
    large_baskets = materialize(
        basket_sizes.where(F.col("size") > block_products), "large-baskets"
    )
    basket_count = observation.get["count"]

    pair_counts = _count_candidate_pairs(
        _prune_infrequent_products(items, support, min_baskets),
        large_baskets,
        min_baskets,
        block_products,
    )
    pairs = materialize(
        pair_counts.where(F.col("pair_baskets") >= min_baskets), "product-pairs"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    pair_support = F.col("pair_baskets")
    return pairs.select(
        *PAIR_KEY,
        pair_support,
        (pair_support / F.col("baskets_a")).alias("confidence_a_to_b"),
        (pair_support / F.col("baskets_b")).alias("confidence_b_to_a"),
        (
            pair_support.cast("double")
            * basket_count
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )


def _prune_infrequent_products(
    items: DataFrame, support: DataFrame, min_baskets: int
) -> DataFrame:
    """Drop products below the minimum support, but only if a broadcast join can do so without a shuffle."""
    frequent_products = support.where(F.col("count") >= min_baskets).select("product")
    return (
        items.join(F.broadcast(frequent_products), "product", "semi")
        if can_broadcast(frequent_products)
        else items
    )


def _count_candidate_pairs(
    items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_products: int
) -> DataFrame:
    """Compute the exact ``pair_baskets`` count for every pair that can reach ``min_baskets``."""
    if large_baskets.isEmpty():
        return _count_pairs_by_block(items.withColumn("blocks", F.lit(1)))

    large_items = materialize(
        lookup_join(items, large_baskets, "basket").where("size IS NOT NULL"),
        "large-basket-items",
    )
    largest_per_product = top_k_per_key(
        large_items, ["product"], [F.desc("size"), "basket"], min_baskets - 1, "rank"
    )
    deferred_items = materialize(
        largest_per_product.select("basket", "product"), "held-back-items"
    )
    prefix_items = large_items.join(deferred_items, ["basket", "product"], "anti")
    multi_block_items = prefix_items.select(
        "basket",
        "product",
        F.ceil(F.col("size") / block_products).cast("int").alias("blocks"),
    )
    single_block_items = drop_matching(items, large_baskets, "basket").withColumn(
        "blocks", F.lit(1)
    )
    candidates = materialize(
        _count_pairs_by_block(single_block_items.unionByName(multi_block_items)),
        "candidate-pairs",
    )
    return _add_deferred_basket_counts(candidates, deferred_items, large_items)


def _count_pairs_by_block(items: DataFrame) -> DataFrame:
    """Hash each basket's products into ``blocks`` blocks and count product pairs with a self-join per block pair."""
    own_block = F.pmod(F.hash("product"), "blocks")
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = items.select(
        "basket", "product", own_block.alias("own"), other_block.alias("other")
    )
    block_pair_key = {
        "low": F.least("own", "other"),
        "high": F.greatest("own", "other"),
    }
    # Both sides of the self-join reuse the same shuffle.
    keyed_items = replicated.withColumns(block_pair_key).hint("merge")
    joined = keyed_items.alias("a").join(
        keyed_items.alias("b"), ["basket", *block_pair_key]
    )
    pairs = joined.where(
        "a.product < b.product AND (low = high OR a.own != b.own)"
    ).select("a.product", "b.product")
    return (
        pairs.toDF(*PAIR_KEY).groupBy(*PAIR_KEY).agg(F.count("*").alias("pair_baskets"))
    )


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred_items: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that were deferred for either product and contain both."""
    deferred_baskets = materialize(
        deferred_items.groupBy("product").agg(
            F.collect_list("basket").alias("baskets")
        ),
        "held-back",
    )
    probes = [
        lookup_join(
            candidates, deferred_baskets.toDF(join_key, "baskets"), join_key
        ).select(
            *PAIR_KEY,
            F.explode("baskets").alias("basket"),
            F.col(other_key).alias("product"),
        )
        for join_key, other_key in (PAIR_KEY, PAIR_KEY[::-1])
    ]
    basket_items = large_items.select("basket", "product", "size")
    matches = lookup_join(
        probes[0].union(probes[1]), basket_items, ["basket", "product"]
    ).where("size IS NOT NULL")
    increments = (
        matches.select(*PAIR_KEY, "basket").distinct().select(*PAIR_KEY, F.lit(1))
    )
    return (
        candidates.union(increments)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )
