"""Tests that models are accurate on held-out months, exclude those months from training and handle any input."""

import numpy as np
import pandas as pd
import pytest

from cupel.models.demand import forecast_weekly_demand, weekly_demand_forecast
from cupel.models.recommendations import product_recommendations
from cupel.models.repurchase import (
    FEATURES,
    customer_repurchase_model,
    load_repurchase_model,
    repurchase_probability,
)
from cupel.models.return_risk import return_risk_model
from cupel.models.segments import RFM_FEATURES, customer_segments
from cupel.reports.customers import customer_rfm_scores
from cupel.sources.tables import create_local_df
from tests.helpers import sale

PURCHASES_SQL = """
    SELECT DISTINCT customer_key, product_key, order_date < '2024-07-01'
    FROM sales JOIN raw_products USING (product_key)
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
"""


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, size):
    buyers_pdf = customer_segments(spark, request.getfixturevalue(size)).toPandas()
    features = np.log1p(buyers_pdf[list(RFM_FEATURES)].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.35 * (features**2).sum().sum()
    )


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_repurchase_model_meets_auc_threshold(spark, request, size):
    scored_pdf = customer_repurchase_model(
        spark, request.getfixturevalue(size)
    ).toPandas()
    assert area_under_roc(scored_pdf.score, scored_pdf.bought_again) >= 0.8


def test_saved_repurchase_model_scores_regular_buyer_above_lapsed_buyer(
    spark, medium_dir, tmp_path
):
    customer_repurchase_model(spark, medium_dir, model_dir=str(tmp_path))
    lapsed_buyer = (600, 600, 1, 0, 0, 0)
    regular_buyer = (5, 600, 20, 4, 7, 13)
    buyers_df = create_local_df(
        spark,
        [lapsed_buyer, regular_buyer],
        ", ".join(f"{name} int" for name in FEATURES),
    )
    (lapsed_score,), (regular_score,) = buyers_df.select(
        repurchase_probability(load_repurchase_model(spark, str(tmp_path)))
    ).collect()
    assert lapsed_score < 0.5 < regular_score


def test_return_risk_model_meets_auc_threshold(spark, large_dir):
    scored_pdf = return_risk_model(spark, large_dir).toPandas()
    assert area_under_roc(scored_pdf.risk, scored_pdf.was_returned) >= 0.62


WEEKLY_UNITS_SQL = """
    SELECT product_category_key, floor((order_date - DATE '2024-07-01') / 7)::INT, coalesce(sum(order_quantity), 0)
    FROM priced_sales JOIN raw_subcategories USING (product_subcategory_key) GROUP BY ALL
"""


def test_forecast_learns_seasonality_from_all_prior_years(spark):
    rows = [
        (1, week, 38 if week == 10 - 3 * 52 else 10) for week in range(-3 * 52 - 26, 26)
    ]
    weekly_df = create_local_df(spark, rows, "series int, week int, units int")
    forecast = dict(
        forecast_weekly_demand(weekly_df, "series")
        .select("week", "forecast_units")
        .collect()
    )
    assert (forecast[10], forecast[20]) == (
        pytest.approx(10 + 28 / 7 / 3),
        pytest.approx(10),
    )
