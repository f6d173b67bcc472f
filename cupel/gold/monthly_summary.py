"""A materialized summary of sales by month and product, refreshed incrementally."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cupel.functions.dates import is_in_unix_days, month_start
from cupel.functions.evaluation import prevent_inlining
from cupel.functions.numbers import total
from cupel.gold.views import GoldSchema
from cupel.sources import storage
from cupel.sources.batches import BATCH_COLUMN, BatchFolder

VIEW = "monthly_product_sales"

SCHEMA = "order_month date, product_key bigint, line_count bigint, units bigint, customers bigint, last_run int"


class MonthlySummary:
    """Maintains the month-partitioned summary and each run's input rows under ``root``.

    Distinct customer counts aren't additive, so affected months are recomputed from four stored input columns.
    The input rows are sorted by month, which lets a refresh skip the Parquet pages of unaffected months.
    """

    def __init__(self, root: str, gold: GoldSchema):
        self._gold = gold
        self._contributions = BatchFolder(
            gold.spark, storage.join(root, "contributions")
        )
        self.path = storage.join(root, "summary")

    def refresh(self, run_no: int, new_sales_df: DataFrame) -> int:
        """Ingest silver sales rows as run ``run_no`` and return the number of month partitions rewritten.

        Idempotent: retrying a completed or interrupted run produces the same summary.
        """
        order_month = prevent_inlining(month_start("order_date")).alias("order_month")
        batch_df = new_sales_df.select(
            order_month, "product_key", "customer_key", "order_quantity"
        )
        batch_df = batch_df.where("order_month IS NOT NULL")
        observation = Observation()
        observed_df = batch_df.observe(
            observation, F.collect_set(F.unix_date("order_month")).alias("months")
        )
        self._contributions.write(
            run_no, observed_df.sortWithinPartitions("order_month")
        )
        months = observation.get["months"]

        affected_df = self._contributions.read_numbered(batch_df.schema).where(
            is_in_unix_days("order_month", months)
        )
        summary_df = affected_df.groupBy("order_month", "product_key").agg(
            F.count("*").alias("line_count"),
            total("order_quantity").alias("units"),
            F.count_distinct("customer_key").alias("customers"),
            F.max(BATCH_COLUMN).cast("int").alias("last_run"),
        )
        with storage.swapping_in(self._gold.spark, self.path) as staging_path:
            summary_df.hint("rebalance", "order_month").write.partitionBy(
                "order_month"
            ).parquet(staging_path)
        if months:
            self._gold.serve_folder(VIEW, self.path)
        return len(months)

    def read(self) -> DataFrame:
        """Return one row per month and product. ``last_run`` is the latest run that contributed to that row."""
        summary_df = self._gold.spark.read.schema(SCHEMA).parquet(self.path)
        return summary_df.select(
            "order_month", "product_key", "line_count", "units", "customers", "last_run"
        )
