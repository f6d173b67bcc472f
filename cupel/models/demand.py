"""Weekly demand forecasting per category, based on seasonality and trend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CATEGORIES
from cupel.facts import (
    read_categorized_products,
    read_dated_sales,
    aggregate_product_totals,
)
from cupel.sources.scratch import materialize

FORECAST_WEEKS = 26
WEEKS_PER_YEAR = 52

# Seasonality is the total of all prior years, averaged over this many weeks on either side to smooth out promotions.
SMOOTHING_WEEKS = 3

# The trend is the growth in this many trailing weeks relative to the same weeks of all prior years.
TREND_WEEKS = 26

# If year-over-year change exceeds this factor either way, prior years aren't comparable, so use the recent mean.
PLAUSIBLE_GROWTH = 3


def forecast_weekly_demand(weekly_units: DataFrame, series_col: str) -> DataFrame:
    """Return the (``series_col``, ``week``, ``units``) rows from week 0 onward, with ``forecast_units`` added.

    The forecast uses only the history before week 0, in full, and treats missing weeks as zero sales.
    Prior years are summed, so each is weighted by its volume and outlier dates have little effect.
    """
    history = weekly_units.where("week < 0")
    aligned_week = (
        F.pmod(F.col("week") + TREND_WEEKS, F.lit(WEEKS_PER_YEAR)) - TREND_WEEKS
    )

    def mean_units_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units"))) / TREND_WEEKS

    trends = (
        history.where(aligned_week < 0)
        .groupBy(series_col)
        .agg(
            mean_units_where(F.col("week") == aligned_week).alias("recent"),
            mean_units_where(F.col("week") == aligned_week - WEEKS_PER_YEAR).alias(
                "year_earlier"
            ),
            mean_units_where(F.col("week") < aligned_week).alias("all_earlier"),
        )
    )
    offsets = F.explode(
        F.sequence(F.lit(-SMOOTHING_WEEKS), F.lit(SMOOTHING_WEEKS))
    ).alias("offset")
    seasonal_week = F.pmod(
        F.col("week") + F.col("offset"), F.lit(WEEKS_PER_YEAR)
    ).alias("week")
    exploded = history.select("*", offsets).where("week + offset < 0")
    seasonality = exploded.groupBy(series_col, seasonal_week).agg(
        (F.sum("units") / (2 * SMOOTHING_WEEKS + 1)).alias("season")
    )

    is_comparable = F.try_divide("recent", "year_earlier").between(
        1 / PLAUSIBLE_GROWTH, PLAUSIBLE_GROWTH
    )
    seasonal_forecast = F.when(
        is_comparable, F.zeroifnull("season") * F.try_divide("recent", "all_earlier")
    )
    forecast = F.greatest(F.coalesce(seasonal_forecast, "recent"), F.lit(0.0)).alias(
        "forecast_units"
    )
    horizon = (
        weekly_units.where("week >= 0")
        .join(trends, series_col, "left")
        .join(seasonality, [series_col, "week"], "left")
    )
    return horizon.select(*weekly_units.columns, forecast)


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: str = "2024-07-01"
) -> DataFrame:
    """Return forecast and actual units per category for the 26 weeks starting at ``first_week``."""
    start_date = F.lit(first_week).cast("date")
    category_col = "product_category_key"
    week = F.floor(F.datediff("order_date", start_date) / 7).cast("int")
    sales = read_dated_sales(spark, data_dir).where(week < FORECAST_WEEKS)
    product_totals = aggregate_product_totals(sales, [week.alias("week")]).join(
        read_categorized_products(spark, data_dir), "product_key"
    )

    all_weeks = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS - 1)))
    weekly_units = (
        CATEGORIES.source_rows(spark, data_dir)
        .select(category_col, all_weeks.alias("week"), F.lit(0).alias("units"))
        .union(
            product_totals.where(F.col(category_col).isNotNull()).select(
                category_col, "week", "units"
            )
        )
        .groupBy(category_col, "week")
        .agg(F.sum("units").alias("units"))
    )
    return forecast_weekly_demand(
        materialize(weekly_units, "weekly-units"), category_col
    ).select(
        category_col,
        F.date_add(start_date, F.col("week") * 7).alias("week_start"),
        F.col("units").alias("actual_units"),
        "forecast_units",
    )
