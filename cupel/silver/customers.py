"""Apply the customer change data capture (CDC) feed to the silver layer.

Each update is the full customer row after a change. Updates can be duplicated, late or out of order,
so the latest one is selected by ``changed_at``, with ``update_id`` as the tiebreaker.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS, SALES, Dataset
from cupel.errors import ConsistencyError
from cupel.operators.latest import latest_rows
from cupel.operators.upsert import KeyedTable
from cupel.session import run_concurrently
from cupel.silver.layer import COPIES, CUSTOMER_KEY, PURGED_ACCOUNTS, SilverLayer
from cupel.silver.order_lines import anonymize_purged_lines
from cupel.silver.uploads import UPLOADED_SALES
from cupel.sources import storage
from cupel.sources.scratch import materialize
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.table_folders import Commit
from cupel.sources.tables import read_table, union_all

CUSTOMER_CHANGES = "customer_changes"
CUSTOMER_HISTORY = "customer_history"

# Other silver datasets that reference customers, mapped to the dataset whose purge policy they follow.
_DERIVED_DATASET_SOURCES = {CUSTOMER_HISTORY: CUSTOMERS, UPLOADED_SALES: SALES}

KEY = CUSTOMER_KEY
UPDATE_ORDER = ("changed_at", "update_id")
UPDATES_TABLE = "customer_updates"
UPDATES_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, is_deleted boolean, {CUSTOMERS.schema}"


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer change feed from ``data_dir``."""
    return read_table(spark, data_dir, UPDATES_TABLE, UPDATES_SCHEMA)


def latest_changes_table(silver: SilverLayer) -> KeyedTable:
    """Return the table that stores the latest update for each changed customer."""
    return KeyedTable(
        SnapshotFolder(silver.spark, storage.join(silver.root, CUSTOMER_CHANGES)),
        [KEY],
        UPDATE_ORDER,
    )


def record_changes(updates_df: DataFrame, silver: SilverLayer) -> None:
    """Upsert ``updates_df`` into the ``latest_changes_table``.

    A closed account is kept as a tombstone with its PII set to null, so an older update can't restore it.
    """
    transformed_df = CUSTOMERS.to_silver(updates_df)
    pii_columns = [
        name
        for name in transformed_df.columns
        if name not in (KEY, "is_deleted", *UPDATE_ORDER)
    ]
    changes_df = transformed_df.withColumns(
        {name: F.when(~F.col("is_deleted"), F.col(name)) for name in pii_columns}
    )
    latest_changes_table(silver).merge(changes_df)


def merge_updates(updates_df: DataFrame, silver: SilverLayer) -> DataFrame:
    """Apply the inserts, updates and deletes in ``updates_df`` to silver customers and return the stored result.

    All writes are idempotent, so a merge interrupted at any point is safe to rerun.
    """
    record_changes(updates_df, silver)
    changes_df = latest_changes_table(silver).read()
    upserts_df = changes_df.where(~F.col("is_deleted")).withColumnRenamed(
        "changed_at", "last_changed_at"
    )
    if (purged_folder := silver.folder(PURGED_ACCOUNTS)).exists():
        # An update only supersedes a closure if it is newer, in which case it reopens the account.
        purged_folder.rewrite(
            lambda accounts_df: accounts_df.join(upserts_df, KEY, "anti")
        )

    def apply_changes(customers_df: DataFrame) -> DataFrame:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        unchanged_df = customers_df.join(changes_df, KEY, "anti").withColumn(
            "last_changed_at", null_timestamp
        )
        merged_df = unchanged_df.unionByName(
            upserts_df.withColumn(COPIES, F.lit(1)), allowMissingColumns=True
        )
        return merged_df.select(*unchanged_df.columns)

    return silver.folder(CUSTOMERS.name).rewrite(apply_changes)


def purge_closed_accounts(updates_df: DataFrame, silver: SilverLayer) -> DataFrame:
    """Delete closed accounts from silver customers and customer history, and null out their key in sales.

    Closures are recorded first, so neither an older update nor a later load can restore an account.
    Each rewritten dataset is read back for validation, and none is published if any still has a closed key.
    Superseded snapshots retain the accounts until they expire. Returns the affected row counts per account.
    """
    latest_updates_df = latest_rows(updates_df, [KEY], UPDATE_ORDER)
    # Updates that reopen an account aren't applied here, but they still supersede an earlier closure.
    record_changes(latest_updates_df.where("is_deleted"), silver)
    recorded_df = latest_changes_table(silver).settle()
    states_df = union_all(
        df.select(KEY, "is_deleted", *UPDATE_ORDER) for df in (recorded_df, updates_df)
    )
    closures_df = latest_rows(states_df, [KEY], UPDATE_ORDER).where("is_deleted")
    closed_df = silver.folder(PURGED_ACCOUNTS).replace(
        closures_df.select(KEY, F.col("changed_at").alias("closed_at"))
    )

    def prepare_purge(dataset: Dataset) -> Commit:
        staged_df, commit = silver.folder(dataset.name).prepare_rewrite(
            partial(silver.without_purged, dataset)
        )
        if (
            remaining_count := staged_df.select(KEY)
            .distinct()
            .join(closed_df, KEY)
            .count()
        ):
            raise ConsistencyError(
                f"{remaining_count} closed accounts remain in {dataset.name}"
            )
        return commit

    report_df = closed_df
    for name, dataset in {
        "customer_rows_removed": CUSTOMERS,
        "sales_rows_detached": SALES,
    }.items():
        counts_df = silver.read(dataset).groupBy(KEY).agg(F.count("*").alias(name))
        report_df = report_df.join(counts_df, KEY, "left").withColumn(
            name, F.zeroifnull(name)
        )
    report_df = materialize(report_df, "purged-accounts")

    derived_datasets = [
        replace(base, name=name)
        for name, base in _DERIVED_DATASET_SOURCES.items()
        if silver.folder(name).exists()
    ]
    for commit in run_concurrently(
        silver.spark, prepare_purge, [CUSTOMERS, SALES, *derived_datasets]
    ):
        commit()
    anonymize_purged_lines(silver)
    return report_df


def silver_customers_upsert(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Load the customer export to silver, then apply the change feed."""
    layer = SilverLayer(spark, silver)
    layer.load_tables(data_dir, [CUSTOMERS])
    return merge_updates(read_updates(spark, data_dir), layer)


def silver_closed_account_purge(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Load customers and sales to silver, then purge the accounts that the change feed marks as closed."""
    layer = SilverLayer(spark, silver)
    layer.load_tables(data_dir, [CUSTOMERS, SALES])
    return purge_closed_accounts(read_updates(spark, data_dir), layer)
