"""Customer history: SCD Type 2 versions and diffs between two points in time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import CUSTOMERS
from cupel.operators.latest import latest_rows
from cupel.operators.running import OrderedBlocks
from cupel.silver.customers import CUSTOMER_HISTORY, KEY, UPDATE_ORDER, read_updates
from cupel.silver.layer import SilverLayer

TRACKED_COLUMNS = ("full_name", "email_address", "annual_income", "occupation")


def build_customer_events(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the customer export and change feed into one event log. Export rows have no timestamp and sort first."""
    return customers.withColumn("is_deleted", F.lit(False)).unionByName(
        updates, allowMissingColumns=True
    )


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period in which an open account's tracked columns are unchanged.

    ``valid_from`` is null for the exported state and ``valid_to`` is null for the current version. Closing
    an account ends its version without starting a new one. A customer's updates may span any number of tasks.
    """
    updated_keys = updates.select(KEY).distinct()
    null_ts = F.lit(None).cast("timestamp_ntz")
    unchanged_versions = CUSTOMERS.to_silver(
        customers.join(updated_keys, KEY, "anti")
    ).select(
        KEY,
        F.lit(1).alias("version_no"),
        *TRACKED_COLUMNS,
        null_ts.alias("valid_from"),
        null_ts.alias("valid_to")
    )
    versions = _versions_from_events(
        build_customer_events(customers.join(updated_keys, KEY, "semi"), updates)
    )
    return versions.unionByName(unchanged_versions).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def _versions_from_events(events: DataFrame) -> DataFrame:
    """Build versions from state-changing events, each valid until the next. A null state marks a closed account."""
    states = CUSTOMERS.to_silver(events).select(
        KEY,
        *UPDATE_ORDER,
        F.when(~F.col("is_deleted"), F.struct(*TRACKED_COLUMNS)).alias("state")
    )
    timeline = OrderedBlocks.split(
        latest_rows(states, [KEY, "changed_at"], ["update_id"]), [KEY], ["changed_at"]
    )
    changes = timeline.with_preceding(
        previous=(F.max, F.struct("changed_at", "state"))
    ).where(~F.col("state").eqNullSafe(F.col("previous.state")))
    starts_version = F.col("state").isNotNull()
    numbered = changes.with_preceding(
        earlier=(F.sum, starts_version.cast("int"))
    ).with_following(valid_to=(F.min, "changed_at"))
    return numbered.rows.where(starts_version).select(
        KEY,
        (F.zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def diff_customer_states(
    customers: DataFrame, updates: DataFrame, earlier: str, later: str
) -> DataFrame:
    """Return the customers 'added', 'removed' or 'changed' between two timestamps, with the changed columns.

    The state as of a timestamp includes only updates strictly before it. Values are compared without normalization.
    """
    value_columns = [name for name in customers.columns if name != KEY]
    state = F.when(~F.col("is_deleted"), F.struct(*value_columns))

    def is_before(cutoff: str) -> Column:
        return F.coalesce(
            F.col("changed_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True)
        )

    def get_state_as_of(cutoff: str) -> Column:
        return F.max_by(state, F.when(is_before(cutoff), F.struct(*UPDATE_ORDER)))

    # Only customers with an update between the two timestamps can differ.
    updated_keys = (
        updates.where(is_before(earlier) != is_before(later)).select(KEY).distinct()
    )
    events = build_customer_events(customers.join(updated_keys, KEY, "semi"), updates)
    states = events.groupBy(KEY).agg(
        get_state_as_of(earlier).alias("old"), get_state_as_of(later).alias("new")
    )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns)
    )
    return states.where(~old.eqNullSafe(new)).select(
        KEY,
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", changed_columns).alias("changed_columns"),
    )


def silver_customer_history(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Write every customer version and its validity period to the silver layer."""
    versions = build_customer_versions(
        CUSTOMERS.source_rows(spark, data_dir), read_updates(spark, data_dir)
    )
    return SilverLayer(spark, silver).folder(CUSTOMER_HISTORY).replace(versions)


def customer_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "2023-01-01",
    later: str = "2024-01-01",
) -> DataFrame:
    """Return the customers added, removed or changed between two dates, comparing start-of-day states."""
    return diff_customer_states(
        CUSTOMERS.source_rows(spark, data_dir),
        read_updates(spark, data_dir),
        earlier,
        later,
    )
