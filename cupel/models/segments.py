"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import PRODUCTS
from cupel.facts import cast_decimals_to_double, read_customer_sales
from cupel.reports.customers import compute_rfm_metrics
from cupel.sources.scratch import scratch_folder
from cupel.sources.snapshots import SnapshotFolder

RFM_FEATURES = ("recency_days", "order_days", "revenue")


def fit_segment_model(buyers: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit k-means on the log-transformed, standardised ``RFM_FEATURES`` of ``buyers``."""
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=40, tol=0.01, seed=7),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(buyers))


def assign_segments(buyers: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each buyer the ``segment`` with the nearest centroid."""
    return model.transform(_with_log_features(buyers)).select(
        *buyers.columns, "segment"
    )


def load_segment_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model saved under ``model_dir``."""
    return PipelineModel.load(SnapshotFolder(spark, model_dir).current())


def _with_log_features(buyers: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    return buyers.withColumn("logarithms", array_to_vector(F.array(*log_features)))


def customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a five-segment model, and assign each buyer to a segment."""
    buyers = cast_decimals_to_double(
        compute_rfm_metrics(
            read_customer_sales(spark, data_dir), PRODUCTS.source_rows(spark, data_dir)
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    model = fit_segment_model(buyers)
    with SnapshotFolder(
        spark, model_dir or scratch_folder(spark, "segment-model")
    ).draft() as path:
        model.save(path)
    return assign_segments(buyers, model)
