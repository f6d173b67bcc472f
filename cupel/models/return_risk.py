"""Return risk model that predicts which ordered products will be returned.

The model is a hierarchy of smoothed return rates. Each product's rate is shrunk towards its
subcategory's rate, which is shrunk towards the overall rate. Shrinkage is stronger when fewer items were sold.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS, RETURNS
from cupel.facts import read_dated_sales, has_order_number
from cupel.functions.dates import read_date
from cupel.functions.numbers import total
from cupel.operators.lookup import lookup_join
from cupel.sources.scratch import materialize, materialize_with_metrics, scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import create_local_df

ITEM_KEY = ["order_number", "product_key"]

# Smoothing pseudo-count: the parent level's rate has the weight of this many observed items.
PRIOR_WEIGHT = 100

# Schema of the saved model. The row with a null key holds the overall risk.
SCHEMA = "product_key bigint, risk double"


class ReturnRiskModel(NamedTuple):
    """The ``risk`` for each catalogued or sold ``product_key``, with an overall fallback for unseen products."""

    product_risks: DataFrame
    overall_risk: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ReturnRiskModel":
        """Load the latest model saved under ``model_dir``."""
        risks = SnapshotFolder(spark, model_dir).read(SCHEMA)
        return cls(
            risks.where("product_key IS NOT NULL"),
            risks.where("product_key IS NULL").first().risk,
        )

    def score(self, items: DataFrame) -> DataFrame:
        """Add a ``risk`` column to ``items`` by ``product_key``, defaulting to the overall risk."""
        return lookup_join(items, self.product_risks, "product_key").fillna(
            self.overall_risk, "risk"
        )


def build_order_items(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Build one row per order and product in dated ``sales``, with ``ordered_on``, ``was_returned`` and ``returned_on``."""
    has_item_key = has_order_number() & F.col("product_key").isNotNull()
    items = (
        sales.where(has_item_key)
        .groupBy(*ITEM_KEY)
        .agg(F.min("order_date").alias("ordered_on"))
    )
    returned_items = (
        returns.where(has_item_key)
        .groupBy(*ITEM_KEY)
        .agg(
            F.lit(True).alias("was_returned"),
            F.min(read_date("return_date")).alias("returned_on"),
        )
    )
    return items.join(returned_items, ITEM_KEY, "left").fillna(False, "was_returned")


def fit_return_risk(
    items: DataFrame, products: DataFrame, cut_off: Column, model_dir: str
) -> ReturnRiskModel:
    """Fit and save the model on the output of ``build_order_items``, using orders and returns before ``cut_off``."""
    item_counts = (
        items.where(F.col("ordered_on") < cut_off)
        .groupBy("product_key")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("returned_on") < cut_off).alias("returned"),
        )
    )
    product_stats = item_counts.join(
        products.select("product_key", "product_subcategory_key"), "product_key", "full"
    )
    product_stats, metrics = materialize_with_metrics(
        product_stats.fillna(0, ["items", "returned"]),
        "return-records",
        risk=(total("returned") + 1) / (total("items") + 2),
    )
    subcategory_risks = product_stats.groupBy("product_subcategory_key").agg(
        _smoothed_return_rate(
            F.sum("returned"), F.sum("items"), F.lit(metrics["risk"])
        ).alias("wider_risk")
    )
    with_priors = lookup_join(
        product_stats,
        materialize(subcategory_risks, "subcategory-risks"),
        "product_subcategory_key",
    )
    risk = _smoothed_return_rate(
        F.col("returned"),
        F.col("items"),
        F.coalesce("wider_risk", F.lit(metrics["risk"])),
    )

    spark = items.sparkSession
    fallback_df = create_local_df(spark, [(None, metrics["risk"])], SCHEMA)
    SnapshotFolder(spark, model_dir).replace(
        fallback_df.union(with_priors.select("product_key", risk))
    )
    return ReturnRiskModel.load(spark, model_dir)


def _smoothed_return_rate(
    return_count: Column, item_count: Column, prior_rate: Column
) -> Column:
    return (return_count + PRIOR_WEIGHT * prior_rate) / (item_count + PRIOR_WEIGHT)


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: str = "2024-07-01",
    model_dir: str | None = None,
) -> DataFrame:
    """Score the return risk of each item ordered on or after ``cut_off``, and include the actual outcome."""
    cut_off_date = F.lit(cut_off).cast("date")
    items = materialize(
        build_order_items(
            read_dated_sales(spark, data_dir), RETURNS.source_rows(spark, data_dir)
        ),
        "items",
    )
    model_dir = model_dir or scratch_folder(spark, "return-risk-model")
    model = fit_return_risk(
        items, PRODUCTS.source_rows(spark, data_dir), cut_off_date, model_dir
    )
    return model.score(items.where(F.col("ordered_on") >= cut_off_date)).select(
        *ITEM_KEY, "was_returned", "risk"
    )
