"""Stream-stream join of returns to the sales lines they reference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.datasets import RETURNS, SALES
from cupel.sources import storage
from cupel.sources.batches import BatchFolder
from cupel.sources.scratch import scratch_folder
from cupel.sources.tables import read_parquet_files, union_all
from cupel.streaming.files import FileStream, for_each_batch, source_stream

# Join window: a return may be exported up to this many days before or after its sale is exported.
DAYS_BEFORE_SALE = 7
DAYS_AFTER_SALE = 60

JOIN_KEY = ["order_number", "product_key"]
SALE_COLUMNS = ["order_line_item", "customer_key", "order_quantity", "sale_exported_at"]
RETURN_COLUMNS = ["return_quantity", "return_exported_at"]
PAIR_SCHEMA = (
    "order_number string, product_key bigint, order_line_item int, customer_key bigint, order_quantity int, "
    "sale_exported_at timestamp_ntz, return_quantity int, return_exported_at timestamp_ntz"
)

# Export times are bucketed into periods of this length, so a return's candidate sales span at most two periods.
PERIOD_DAYS = DAYS_BEFORE_SALE + DAYS_AFTER_SALE + 1


def stream_return_pairs(
    returns: FileStream, sales: FileStream, target: str, every: str | None = None
) -> StreamingQuery:
    """Join returns to sales and append the matched pairs to ``target``, regardless of arrival order.

    A watermark would drop late data, so both streams are persisted as Parquet history instead of in Spark's
    state store. A pair is written by the batch in which its second row arrives, and each batch
    lists and reads only the history periods that its export times can match.
    """

    def join_batch(returns_df: DataFrame, sales_df: DataFrame, batch_id: int) -> None:
        returns_state, sales_state = (
            _JoinState(sales_df.sparkSession, target, side)
            for side in ("return", "sale")
        )
        new_returns, return_periods = returns_state.add(
            batch_id, returns_df, RETURN_COLUMNS
        )
        new_sales, sale_periods = sales_state.add(batch_id, sales_df, SALE_COLUMNS)
        # One side of each join holds only new rows, so a small batch is broadcast and the history is not shuffled.
        pair_dfs = [
            match_returns(
                new_returns,
                sales_state.around(return_periods, batch_id, new_sales.schema),
            ),
            match_returns(
                returns_state.around(sale_periods, batch_id - 1, new_returns.schema),
                new_sales,
            ),
        ]
        BatchFolder(sales_df.sparkSession, target).write(batch_id, union_all(pair_dfs))

    return for_each_batch([returns, sales], join_batch, target, every)


class _JoinState:
    """Parquet-backed state for one side of the join (sales or returns), partitioned by export period, then batch."""

    def __init__(self, spark: SparkSession, target: str, side: str):
        self._spark = spark
        self._root = storage.join(target, "_history", side)
        self._time = f"{side}_exported_at"

    def add(
        self, batch_id: int, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, list[int]]:
        """Persist the rows that have a join key and export time, replacing any earlier attempt at this batch.

        Return the persisted rows and their periods.
        """
        df = df.withColumnRenamed("exported_at", self._time).select(*JOIN_KEY, *columns)
        valid_df = df.where("order_number != '' AND product_key IS NOT NULL").dropna(
            subset=self._time
        )
        with storage.transient_folder(
            self._spark, self._root, "_incoming"
        ) as staging_dir:
            valid_df.withColumn("period", _time_bucket(self._time)).write.partitionBy(
                "period"
            ).parquet(staging_dir)
            periods = storage.numbered(self._spark, staging_dir, "period=")
            paths = [
                self._folder(p).adopt(
                    batch_id, storage.join(staging_dir, f"period={p}")
                )
                for p in periods
            ]
        for period in periods:
            self._folder(period).compact(batch_id, df.schema, JOIN_KEY)
        return read_parquet_files(self._spark, paths, df.schema), periods

    def around(
        self, periods: Sequence[int], max_batch_id: int, schema: StructType
    ) -> DataFrame:
        """Read the rows in ``periods`` and their adjacent periods, up to and including batch ``max_batch_id``."""
        candidate_periods = sorted(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        paths = [
            path
            for period in candidate_periods
            for path in self._folder(period).paths_before(max_batch_id + 1)
        ]
        return read_parquet_files(self._spark, paths, schema)

    def _folder(self, period: int) -> BatchFolder:
        return BatchFolder(self._spark, storage.join(self._root, f"period-{period}"))


def _time_bucket(timestamp_col: str, offset_days: int = 0) -> Column:
    return F.floor((F.unix_date(F.to_date(timestamp_col)) + offset_days) / PERIOD_DAYS)


def match_returns(returns_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Join returns to sales on order and product, keeping pairs whose export times fall within the join window.

    The period is part of the join key, so rows with a hot key are compared only with rows that are close in time.
    """
    within_window = F.expr(
        f"return_exported_at BETWEEN sale_exported_at - INTERVAL {DAYS_BEFORE_SALE} DAYS "
        f"AND sale_exported_at + INTERVAL {DAYS_AFTER_SALE} DAYS"
    )
    periods = F.sequence(
        *(
            _time_bucket("return_exported_at", days)
            for days in (-DAYS_AFTER_SALE, DAYS_BEFORE_SALE)
        )
    )
    sales_df = sales_df.withColumn("period", _time_bucket("sale_exported_at"))
    returns_df = returns_df.withColumn("period", F.explode(periods))
    return (
        sales_df.join(returns_df, [*JOIN_KEY, "period"])
        .where(within_window)
        .drop("period")
    )


def read_return_pairs(spark: SparkSession, target: str) -> DataFrame:
    """Read the matched pairs written by ``stream_return_pairs``."""
    return BatchFolder(spark, target).read(PAIR_SCHEMA)


def stream_returns_to_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process the returns and sales received since the last run on ``target`` and return all pairs matched so far."""
    target = target or scratch_folder(spark, "return-pairs")
    returns = source_stream(spark, data_dir, RETURNS)
    sales = source_stream(spark, data_dir, SALES)
    stream_return_pairs(returns, sales, target).awaitTermination()
    return read_return_pairs(spark, target)
