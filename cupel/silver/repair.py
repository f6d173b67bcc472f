"""Impute missing values in sales rows from other lines of the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.facts import has_order_number
from cupel.operators.lookup import lookup_join
from cupel.silver.layer import SilverLayer
from cupel.sources.scratch import materialize
from cupel.sources.tables import coalesce_for_write

REPAIRED_SALES = "repaired_sales"

# Order-level columns, which should have the same value on every line of an order.
ORDER_COLUMNS = ("order_date", "customer_key", "territory_key")


def repair_from_order(sales_df: DataFrame) -> DataFrame:
    """Impute missing order-level values and return only the repaired rows, in silver form with ``repaired_columns``.

    A null or unparseable value is imputed only if the order has exactly one distinct non-null value for that column.
    """
    lines_df = sales_df.where(has_order_number()).withColumns(
        SALES.typed_columns(sales_df)
    )
    fill_columns = {name: f"agreed_{name}" for name in ORDER_COLUMNS}
    orders_df = lines_df.groupBy("order_number").agg(
        *(
            F.when(
                (F.count(name) < F.count("*")) & (F.min(name) == F.max(name)),
                F.min(name),
            ).alias(fill_columns[name])
            for name in ORDER_COLUMNS
        )
    )
    fill_values_df = materialize(
        orders_df.dropna(how="all", subset=list(fill_columns.values())),
        "repairable-orders",
    )

    repaired_names = [
        F.when(F.col(name).isNull() & F.col(fill_columns[name]).isNotNull(), name)
        for name in ORDER_COLUMNS
    ]
    return (
        lookup_join(lines_df, fill_values_df, "order_number")
        .withColumn("repaired_columns", F.concat_ws(",", *repaired_names))
        .where("repaired_columns != ''")
        .withColumns(
            {name: F.coalesce(name, fill_columns[name]) for name in ORDER_COLUMNS}
            | SALES.derive()
        )
        .select(*sales_df.columns, "multiply", "repaired_columns")
    )


def silver_sales_repair(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Write the sales rows with an imputed order date, customer or territory, for review before a merge."""
    repaired_df = repair_from_order(SALES.source_rows(spark, data_dir))
    return (
        SilverLayer(spark, silver)
        .folder(REPAIRED_SALES)
        .replace(coalesce_for_write(repaired_df))
    )
