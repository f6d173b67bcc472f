"""Silver sales deduplicated to the latest version of each order line."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.facts import is_missing_line_key
from cupel.operators.upsert import deduplicate_stored_rows, merge_into_partitions
from cupel.session import run_concurrently
from cupel.silver.layer import SilverLayer
from cupel.sources import storage
from cupel.sources.batches import BatchFolder
from cupel.sources.partitions import PartitionedFolder
from cupel.sources.scratch import materialize_with_metrics
from cupel.sources.tables import coalesce_for_write

ORDER_LINES = "order_lines"
ORDER_LINES_QUARANTINE = "order_lines_quarantine"

_MERGE_MANIFEST_PREFIX = "_merged-files-"
_KEYLESS = "_keyless"

# The key uses the original order number, because 'SO1' and 'TO1' would collide after recoding.
LINE_KEY = ("source_order_number", "order_line_item")

# The latest export takes precedence. The remaining columns are only deterministic tiebreakers.
PRECEDENCE_COLUMNS = (
    "exported_at",
    "order_quantity",
    "product_key",
    "customer_key",
    "territory_key",
    "order_date",
    "stock_date",
    "file_year",
)

# Spark config key and default for a new dataset's number of key buckets. Aim for about 1 GB per bucket per quarter.
KEY_BUCKETS_CONF = "spark.cupel.keyBuckets", "2"


class SalesBatch(NamedTuple):
    """Staged source sales ``rows``, with the partitions (``parts``) and count (``line_count``) of those with a key."""

    rows: DataFrame
    parts: list[int]
    line_count: int


def order_lines_folder(silver: SilverLayer) -> PartitionedFolder:
    """Return the order lines folder, partitioned by export quarter and key bucket. Corrections arrive within months."""
    quarter = F.year("exported_at") * 10 + F.quarter("exported_at")
    num_buckets = int(silver.spark.conf.get(*KEY_BUCKETS_CONF))
    return PartitionedFolder(
        silver.spark,
        storage.join(silver.root, ORDER_LINES),
        quarter,
        LINE_KEY,
        num_buckets,
    )


def stage_batch(sales_df: DataFrame, silver: SilverLayer) -> SalesBatch:
    """Materialize source sales rows to a scratch table, collecting batch metrics in the same pass."""
    flagged_df = sales_df.withColumn(_KEYLESS, is_missing_line_key()).withColumnRenamed(
        "order_number", "source_order_number"
    )
    has_key = ~F.col(_KEYLESS)
    partitions = F.collect_set(F.when(has_key, order_lines_folder(silver).partition))
    staged_df, metrics = materialize_with_metrics(
        flagged_df, "sales-batch", parts=partitions, line_count=F.count_if(has_key)
    )
    return SalesBatch(
        staged_df.drop(_KEYLESS).withColumnRenamed(
            "source_order_number", "order_number"
        ),
        **metrics,
    )


def merge_order_lines(
    batch: DataFrame | SalesBatch,
    batch_no: int,
    silver: SilverLayer,
    anew: bool = False,
) -> None:
    """Upsert source sales rows into the order lines, or overwrite them if ``anew`` is set. The source is read once.

    Rows without a key are quarantined under ``batch_no``. A batch is safe to replay, even after an interruption.
    """
    _prepare_merge(batch, batch_no, silver, anew)()


def _prepare_merge(
    batch: DataFrame | SalesBatch,
    batch_no: int,
    silver: SilverLayer,
    anew: bool = False,
) -> Callable[[], object]:
    """Stage the batch if it isn't already staged, and return a callable that runs the merge."""
    target = order_lines_folder(silver)
    quarantine = BatchFolder(
        silver.spark, storage.join(silver.root, ORDER_LINES_QUARANTINE)
    )
    staged_df, partitions, line_count = (
        batch if isinstance(batch, SalesBatch) else stage_batch(batch, silver)
    )
    lines_df = silver.without_purged(SALES, select_keyed_lines(staged_df))

    def merge_lines() -> None:
        if anew:
            target.replace(
                target.current(),
                deduplicate_stored_rows(
                    lines_df, LINE_KEY, PRECEDENCE_COLUMNS, line_count
                ),
            )
        else:
            merge_into_partitions(
                target, lines_df, partitions, PRECEDENCE_COLUMNS, line_count
            )

    def write_quarantine() -> None:
        quarantine.write(
            batch_no, coalesce_for_write(staged_df.where(is_missing_line_key()))
        )

    return partial(
        run_concurrently, silver.spark, call, [merge_lines, write_quarantine]
    )


def list_unmerged_files(files: Sequence[str], silver: SilverLayer) -> list[str]:
    """Return the bronze sales ``files`` that ``merge_new_files`` needs to read."""
    _, merged_files = _read_last_merge(silver)
    return (
        [path for path in files if path not in merged_files]
        if merged_files.issubset(files)
        else list(files)
    )


def merge_new_files(
    files: Sequence[str], silver: SilverLayer, batch: SalesBatch | None = None
) -> None:
    """Merge new bronze sales ``files`` into the order lines, with a full refresh if a merged file is now missing.

    If the rows from ``list_unmerged_files`` are already staged, pass them as ``batch``.
    """
    last_merge_no, merged_files = _read_last_merge(silver)
    if merged_files != set(files):
        pending_batch = batch or SALES.file_rows(
            silver.spark, list_unmerged_files(files, silver)
        )
        merge_order_lines(
            pending_batch,
            last_merge_no + 1,
            silver,
            anew=not merged_files.issubset(files),
        )
        storage.write_text(
            silver.spark,
            _merge_manifest_path(silver, last_merge_no + 1),
            json.dumps(files),
        )


def _read_last_merge(silver: SilverLayer) -> tuple[int, set[str]]:
    """Return the latest merge manifest's number and all files merged up to that point."""
    merge_no = max(
        storage.numbered(
            silver.spark, storage.join(silver.root, ORDER_LINES), _MERGE_MANIFEST_PREFIX
        ),
        default=0,
    )
    return merge_no, (
        set(
            json.loads(
                storage.read_text(silver.spark, _merge_manifest_path(silver, merge_no))
            )
        )
        if merge_no
        else set()
    )


def _merge_manifest_path(silver: SilverLayer, merge_no: int) -> str:
    return storage.join(silver.root, ORDER_LINES, f"{_MERGE_MANIFEST_PREFIX}{merge_no}")


def anonymize_purged_lines(silver: SilverLayer) -> None:
    """Null out the customer keys of purged accounts in any stored order lines."""
    if partitions := order_lines_folder(silver).current():
        order_lines_folder(silver).replace(
            partitions, silver.without_purged(SALES, read_order_lines(silver))
        )


def read_order_lines(silver: SilverLayer) -> DataFrame:
    """Read the latest version of every merged order line."""
    return order_lines_folder(silver).read(
        select_keyed_lines(SALES.no_rows(silver.spark)).schema
    )


def select_keyed_lines(sales_df: DataFrame) -> DataFrame:
    """Return the source sales rows that have a ``LINE_KEY``, transformed to the silver schema."""
    return SALES.to_silver(
        _with_source_order_number(sales_df.where(~is_missing_line_key()))
    )


def _with_source_order_number(sales_df: DataFrame) -> DataFrame:
    return sales_df.select(F.col("order_number").alias("source_order_number"), "*")


def list_file_years(sales_df: DataFrame) -> list[int]:
    """Return the years that have an annual sales file, in ascending order."""
    return sorted(
        row.file_year for row in sales_df.select("file_year").distinct().collect()
    )


def silver_sales_upsert(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Upsert the annual sales files in order, so that re-sent and corrected lines replace earlier versions."""
    sales_df = SALES.source_rows(spark, data_dir)
    layer = SilverLayer(spark, silver)

    def stage_year(year: int) -> Callable[[], object]:
        return _prepare_merge(sales_df.where(F.col("file_year") == year), year, layer)

    for merge in run_concurrently(spark, stage_year, list_file_years(sales_df)):
        merge()
    return read_order_lines(layer)
