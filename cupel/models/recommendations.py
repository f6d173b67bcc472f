"""Product recommendations based on the purchases of similar buyers.

Buyers are grouped by label propagation on the bipartite buyer-product graph (Raghavan, Albert and
Kumara, "Near linear time algorithm to detect community structures in large-scale networks", 2007).
Products are ranked within each group, and each member is recommended the top ones they haven't bought.
There are no pairwise buyer or product comparisons, so every purchase is used and the cost is linear.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS
from cupel.facts import read_customer_sales
from cupel.operators.lookup import lookup_join
from cupel.operators.running import OrderedBlocks
from cupel.sources.scratch import materialize
from cupel.sources.tables import union_all

NUM_RECOMMENDATIONS = 5
NUM_BEST_SELLERS = 10

# A buyer's total weight saturates at about this many order lines, so that no single account dominates.
SATURATION_LINES = 20

# The group of all buyers. Its popularity ranking is the fallback when a buyer's own group has too few candidates.
GLOBAL_GROUP_ID = 0


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: str = "2024-07-01", passes: int = 1
) -> DataFrame:
    """Recommend five ranked products to each buyer before ``cut_off``, excluding past purchases and best-sellers.

    More ``passes`` of label propagation produce fewer, larger buyer groups.
    """
    sales = read_customer_sales(spark, data_dir).where(
        F.col("order_date") < F.lit(cut_off).cast("date")
    )
    line_counts = materialize(
        sales.groupBy("customer_key", "product_key").agg(F.count("*").alias("lines")),
        "purchases",
    )
    popularity = rank_products(line_counts, PRODUCTS.source_rows(spark, data_dir))
    matched = lookup_join(line_counts, popularity, "product_key").where(
        "place IS NOT NULL"
    )
    buyers = materialize(
        matched.groupBy("customer_key").agg(F.sum("lines").alias("buyer_lines")),
        "buyers",
    )

    # Weights are integer millionths, so that vote totals don't depend on summation order.
    weight = F.ceil(
        1_000_000 * (F.col("lines") / (F.col("buyer_lines") + SATURATION_LINES))
    )
    with_buyer_totals = lookup_join(
        matched.where("place > 0"), buyers, "customer_key", count_keys_in=line_counts
    )
    purchases = materialize(
        with_buyer_totals.select(
            "customer_key", "product_key", "buyer_lines", weight.alias("weight")
        ),
        "weighted-purchases",
    )

    candidates = popularity.where("place > 0")
    groups = assign_buyer_groups(
        purchases, candidates.withColumnRenamed("place", "group"), passes
    )
    global_ranking = candidates.withColumn("group", F.lit(GLOBAL_GROUP_ID))
    rankings = materialize(
        _rank_products_by_group(purchases, groups).unionByName(global_ranking),
        "rankings",
    )
    buyer_candidates = lookup_join(
        _find_top_unpurchased_ranks(purchases, buyers, groups, rankings),
        rankings,
        ["group", "place"],
    )
    return _select_top_recommendations(buyer_candidates)


def rank_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank known products by descending buyer count. Best-sellers have ``place`` <= 0 and candidates start at 1."""
    buyer_counts = purchases.groupBy("product_key").agg(
        (-F.count("*")).alias("descending")
    )
    blocks = OrderedBlocks.split(
        buyer_counts.join(products, "product_key", "semi"),
        [],
        ["descending", "product_key"],
    )
    ranked = blocks.numbered("rank").rows.select(
        "product_key", (F.col("rank") - NUM_BEST_SELLERS).alias("place")
    )
    return materialize(ranked, "product-ranks")


def assign_buyer_groups(
    purchases: DataFrame, product_groups: DataFrame, passes: int
) -> DataFrame:
    """Assign each buyer a ``group``. Buyers and products alternately adopt their neighbours' highest-weight label."""

    def propagate_labels(
        groups: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        top_group = F.min_by("group", F.struct(-F.col("votes"), "group")).alias("group")
        return materialize(
            _sum_group_weights(purchases, groups, source_key, target_key)
            .groupBy(target_key)
            .agg(top_group),
            "taste-groups",
        )

    buyer_groups = propagate_labels(product_groups, "product_key", "customer_key")
    for _ in range(passes):
        product_groups = propagate_labels(buyer_groups, "customer_key", "product_key")
        buyer_groups = propagate_labels(product_groups, "product_key", "customer_key")
    return buyer_groups


def _sum_group_weights(
    purchases: DataFrame, groups: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Join ``purchases`` to ``groups`` on ``source_key`` and sum the weights per ``target_key`` and group."""
    return (
        lookup_join(purchases, groups, source_key)
        .groupBy(target_key, "group")
        .agg(F.sum("weight").alias("votes"))
    )


def _rank_products_by_group(purchases: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank the products bought by each group's members by total weight, with ``place`` starting at 1."""
    votes = _sum_group_weights(
        purchases, groups, "customer_key", "product_key"
    ).withColumn("descending", -F.col("votes"))
    ranked = OrderedBlocks.split(
        votes, ["group"], ["descending", "product_key"]
    ).numbered("place")
    return ranked.rows.select("group", "place", "product_key")


def _find_top_unpurchased_ranks(
    purchases: DataFrame, buyers: DataFrame, groups: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Find each buyer's top five unpurchased ranks in both the group and global rankings, with a 0-based ``preference``.

    If a buyer's n-th purchased product has rank p, then p - n unpurchased products precede it. So the k-th
    unpurchased rank is k plus the number of purchased products preceded by fewer than k unpurchased ones.
    """
    membership_keys = ["customer_key", "group"]
    both_groups = F.explode(F.array("group", F.lit(GLOBAL_GROUP_ID)))
    group_purchases = lookup_join(purchases, groups, "customer_key").withColumn(
        "group", both_groups
    )
    # Any lower-ranked product is preceded by at least five unpurchased ones, so it can be pruned.
    top_purchases = lookup_join(
        group_purchases, rankings, ["group", "product_key"]
    ).where(F.col("place") < F.col("buyer_lines") + NUM_RECOMMENDATIONS)
    numbered = (
        OrderedBlocks.split(
            top_purchases.select(*membership_keys, "place"), membership_keys, ["place"]
        )
        .numbered("n")
        .rows
    )

    rank_exprs = [
        k + F.count_if(F.col("place") - F.col("n") < k)
        for k in range(1, NUM_RECOMMENDATIONS + 1)
    ]
    members = union_all(
        [numbered, groups, buyers.withColumn("group", F.lit(GLOBAL_GROUP_ID))]
    )
    unpurchased = members.groupBy(*membership_keys).agg(
        F.array(*rank_exprs).alias("places")
    )
    preference = F.col("k") + F.when(
        F.col("group") == GLOBAL_GROUP_ID, NUM_RECOMMENDATIONS
    ).otherwise(0)
    return unpurchased.select(
        *membership_keys, F.posexplode("places").alias("k", "place")
    ).withColumn("preference", preference)


def _select_top_recommendations(candidates: DataFrame) -> DataFrame:
    """Select each buyer's top five distinct products by ``preference``, skipping ranks past the end of a ranking."""
    by_preference = [
        F.max(F.when(F.col("preference") == i, F.col("product_key")))
        for i in range(2 * NUM_RECOMMENDATIONS)
    ]
    products = F.slice(
        F.array_distinct(F.array_compact(F.array(*by_preference))),
        1,
        NUM_RECOMMENDATIONS,
    )
    recommendations = candidates.groupBy("customer_key").agg(products.alias("products"))
    slots = recommendations.select(
        "customer_key", F.posexplode("products").alias("index", "product_key")
    )
    return slots.select(
        "customer_key", (F.col("index") + 1).alias("slot"), "product_key"
    )
