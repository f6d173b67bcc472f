"""Repurchase model that predicts which buyers will order again within 180 days."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.facts import read_customer_sales
from cupel.sources.scratch import materialize, scratch_folder
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.tables import create_local_df

HORIZON_DAYS = 180
LOOKBACK_WINDOWS_DAYS = (90, 180, 365)

FEATURES = (
    "days_since_last",
    "days_since_first",
    "order_days",
    *(f"order_days_{days}" for days in LOOKBACK_WINDOWS_DAYS),
)

# Round coefficients to keep scores deterministic, since their last digits depend on task completion order.
COEFFICIENT_DIGITS = 4


def aggregate_history_as_of(as_of_date: date) -> Column:
    """Aggregate a customer's distinct order dates into ``FEATURES`` before ``as_of_date`` and a ``bought_again`` label."""
    age_days = F.datediff(F.lit(as_of_date), "order_date")
    prior_age = F.when(age_days > 0, age_days)
    features = [
        F.min(prior_age),
        F.max(prior_age),
        F.count(prior_age),
        *(F.count_if(prior_age <= days) for days in LOOKBACK_WINDOWS_DAYS),
    ]
    return F.struct(
        *(
            feature.alias(name)
            for name, feature in zip(FEATURES, features, strict=True)
        ),
        F.max(age_days.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
    )


def fit_repurchase_model(histories: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``bought_again`` on the log-transformed ``FEATURES``."""
    examples = histories.select(
        F.array(*map(F.log1p, FEATURES)).alias("features"), "bought_again"
    )
    # One all-zero example per class acts as a prior, so that a model can be fitted even on a short history.
    prior_examples = [([0.0] * len(FEATURES), label) for label in (False, True)]
    examples = examples.union(
        create_local_df(histories.sparkSession, prior_examples, examples.schema)
    )
    training_df = examples.select(
        array_to_vector("features").alias("features"),
        F.col("bought_again").cast("double"),
    )
    return LogisticRegression(labelCol="bought_again", regParam=0.001, maxIter=25).fit(
        training_df
    )


def repurchase_probability(model: LogisticRegressionModel) -> Column:
    """Return the repurchase probability as a native column expression over the ``FEATURES``."""
    weights = model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist()
    terms = [
        weight * F.log1p(name) for name, weight in zip(FEATURES, weights, strict=True)
    ]
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, COEFFICIENT_DIGITS))))
    )


def load_repurchase_model(
    spark: SparkSession, model_dir: str
) -> LogisticRegressionModel:
    """Load the latest model saved under ``model_dir``."""
    return LogisticRegressionModel.load(SnapshotFolder(spark, model_dir).current())


def customer_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: str = "2024-07-01",
    model_dir: str | None = None,
) -> DataFrame:
    """Score each customer who bought before ``cut_off``, and include the actual outcome for the next 180 days.

    The model is trained as of an earlier date whose 180-day label window ends at the cut-off, to avoid data leakage.
    """
    cut_off_date = date.fromisoformat(cut_off)
    order_dates = (
        read_customer_sales(spark, data_dir)
        .select("customer_key", "order_date")
        .distinct()
    )
    histories = order_dates.groupBy("customer_key").agg(
        aggregate_history_as_of(cut_off_date - timedelta(HORIZON_DAYS)).alias(
            "training"
        ),
        aggregate_history_as_of(cut_off_date).alias("scoring"),
    )
    histories = materialize(histories, "purchase-histories")
    model = fit_repurchase_model(histories.select("training.*").where("order_days > 0"))
    with SnapshotFolder(
        spark, model_dir or scratch_folder(spark, "repurchase-model")
    ).draft() as path:
        model.save(path)
    buyers = histories.select("customer_key", "scoring.*").where("order_days > 0")
    return buyers.select(
        "customer_key", "bought_again", repurchase_probability(model).alias("score")
    )
