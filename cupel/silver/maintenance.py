"""Silver maintenance jobs: file compaction, clustering for data skipping, and single-year sales backfills.

Each job preserves a dataset's partitioning and columns, so jobs and loads can run in any order.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cupel.datasets import SALES
from cupel.errors import MissingDatasetError
from cupel.functions.text import column
from cupel.silver.layer import COPIES, ORDER_YEAR, SilverLayer
from cupel.sources import storage
from cupel.sources.table_folders import TableFolder, conform_to_schema
from cupel.sources.tables import list_source_files, estimate_size_bytes

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class CompactionStats(NamedTuple):
    """Row and file counts of a dataset before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def compact(
    folder: TableFolder, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionStats:
    """Rewrite a dataset into files of about ``target_file_bytes``, deduplicating identical rows.

    The ``copies`` column tracks how many times each row was loaded, across repeated compactions. Readers
    see the old files until the new ones are complete.
    """
    existing_df = folder.read()
    rows_before = existing_df.count()
    files_before = len(existing_df.inputFiles())
    file_count = _target_file_count(existing_df, target_file_bytes)
    partition_by = folder.layout().partition_by

    def deduplicate(df: DataFrame) -> DataFrame:
        data_columns = [column(name) for name in df.columns if name != COPIES]
        deduped_df = df.groupBy(*data_columns).agg(
            F.sum(COPIES if COPIES in df.columns else F.lit(1)).alias(COPIES)
        )
        # Unpartitioned datasets need only the deduplication shuffle, which is coalesced to the target file count.
        if not partition_by:
            return deduped_df.coalesce(file_count)
        return deduped_df.repartitionByRange(
            file_count, *map(column, partition_by), F.xxhash64(*data_columns)
        )

    # The row limit splits files if the shuffle has too few partitions. Its headroom avoids tiny trailing files for balanced ones.
    compacted_df = folder.rewrite(
        deduplicate, rows_per_file=math.ceil(1.25 * rows_before / file_count)
    )
    stats = CompactionStats(
        rows_before, files_before, compacted_df.count(), len(compacted_df.inputFiles())
    )
    log.info("compacted %s: %s", folder.root, stats)
    return stats


def cluster_dataset(
    folder: TableFolder,
    cluster_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a dataset sorted by the ``cluster_by`` columns and return the stored result. Its rows are unchanged.

    Late-arriving rows give every appended file a wide date range. After clustering, each file covers a narrow
    range, so a filter on the first clustering column can skip most files using their min/max statistics.
    """
    sort_columns = [
        column(name) for name in (*folder.layout().partition_by, *cluster_by)
    ]

    def cluster_rows(df: DataFrame) -> DataFrame:
        # Salt with each row's original position, so a skewed value too large for one file is spread over several.
        salted_df = df.withColumn(
            "_old_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        partitioned_df = salted_df.repartitionByRange(
            _target_file_count(df, target_file_bytes), *sort_columns, "_old_place"
        )
        return partitioned_df.drop("_old_place").sortWithinPartitions(*sort_columns)

    return folder.rewrite(cluster_rows)


def backfill_year(sales_df: DataFrame, silver: SilverLayer, year: int) -> DataFrame:
    """Overwrite one order year with the matching source rows in ``sales_df`` and return the full stored dataset.

    The new partition is swapped in once it is fully written. Other partitions are left untouched,
    but a dataset that isn't yet partitioned by year is repartitioned first.
    """
    folder = silver.folder(SALES.name)
    order_year = F.year("order_date")
    folder.finish_appends()
    if folder.layout().partition_by != (ORDER_YEAR,):
        folder.rewrite(
            lambda df: df.withColumn(ORDER_YEAR, order_year), partition_by=[ORDER_YEAR]
        )
    existing_df = folder.read()
    observation = Observation()
    year_df = silver.without_purged(
        SALES, SALES.to_silver(sales_df).where(order_year == year)
    )
    year_df = (
        year_df.withColumn(COPIES, F.lit(1))
        if COPIES in existing_df.columns
        else year_df
    )
    year_df = conform_to_schema(year_df, existing_df.drop(ORDER_YEAR).schema).observe(
        observation, F.count("*").alias("rows")
    )
    with storage.swapping_in(folder.spark, folder.current()) as staging_dir:
        year_df.write.parquet(storage.join(staging_dir, f"{ORDER_YEAR}={year:d}"))
        if (
            observation.get["rows"] == 0
            and not existing_df.where(F.col(ORDER_YEAR) == year).isEmpty()
        ):
            raise MissingDatasetError(
                f"the source has no sales ordered in {year}, so the stored year was kept"
            )
    folder.note_partition_sources(list_source_files(sales_df), year)
    return folder.read()


def _target_file_count(df: DataFrame, target_file_bytes: int) -> int:
    return max(1, math.ceil(estimate_size_bytes(df) / target_file_bytes))
