"""Entity resolution: cluster customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS
from cupel.functions.text import ascii_lower
from cupel.operators.graphs import connected_components
from cupel.operators.lookup import lookup_join

IDENTIFIER_COLUMNS = ("email_address", "loyalty_card")

# Identifiers shared by more accounts than this are treated as placeholders (e.g. a shop's own address) and ignored.
MAX_ACCOUNTS_PER_IDENTIFIER = 20


def build_shared_identifier_edges(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_IDENTIFIER
) -> DataFrame:
    """Link accounts that share an identifier to the one with the lowest key, forming a star rather than all pairs.

    Values are compared within the same column, ignoring leading and trailing spaces and ASCII case.
    """
    normalized_values = F.array(
        *(ascii_lower(F.trim(name)) for name in IDENTIFIER_COLUMNS)
    )
    identifiers = customers.select(
        "customer_key", F.posexplode(normalized_values).alias("kind", "value")
    ).where("value != ''")
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        F.count("*").alias("holders"), F.min("customer_key").alias("left")
    )
    shared_identifiers = identifier_stats.where(
        F.col("holders").between(2, max_accounts)
    )
    edges = lookup_join(identifiers, shared_identifiers, ["kind", "value"]).select(
        "left", F.col("customer_key").alias("right")
    )
    return edges.where(F.col("left") != F.col("right"))


def cluster_accounts(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_IDENTIFIER
) -> DataFrame:
    """Label each account with the lowest customer key and the size of its connected component."""
    components = connected_components(
        build_shared_identifier_edges(customers, max_accounts)
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    linked_accounts = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "customer_key"
    )
    return customers.join(linked_accounts, "customer_key", "left").select(
        "customer_key",
        F.coalesce("least", "customer_key").alias("cluster_key"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by a shared email address or loyalty card."""
    return cluster_accounts(CUSTOMERS.source_rows(spark, data_dir))
