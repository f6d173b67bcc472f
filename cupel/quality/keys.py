"""Audits for orphaned foreign keys, duplicate keys and key collisions introduced in silver."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.datasets import (
    CALENDAR,
    CATEGORIES,
    CUSTOMERS,
    DATASETS,
    ORDER_LINE_COLUMNS,
    PRODUCTS,
    RETURNS,
    SALES,
    SUBCATEGORIES,
    TERRITORIES,
    Dataset,
)
from cupel.facts import has_order_number, is_missing_line_key
from cupel.functions.dates import read_date
from cupel.functions.numbers import total
from cupel.operators.grouping import aggregate_small_groups
from cupel.operators.lookup import keep_matching
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize
from cupel.sources.tables import union_all


class ForeignKey(NamedTuple):
    """A column whose values should all exist in a dimension's key column."""

    dataset: Dataset
    column: str
    dimension: Dataset
    key: str


FOREIGN_KEYS = (
    ForeignKey(SALES, "product_key", PRODUCTS, "product_key"),
    ForeignKey(SALES, "customer_key", CUSTOMERS, "customer_key"),
    ForeignKey(SALES, "territory_key", TERRITORIES, "sales_territory_key"),
    ForeignKey(SALES, "order_date", CALENDAR, "calendar_date"),
    ForeignKey(RETURNS, "product_key", PRODUCTS, "product_key"),
    ForeignKey(RETURNS, "territory_key", TERRITORIES, "sales_territory_key"),
    ForeignKey(RETURNS, "return_date", CALENDAR, "calendar_date"),
    ForeignKey(
        PRODUCTS, "product_subcategory_key", SUBCATEGORIES, "product_subcategory_key"
    ),
    ForeignKey(
        SUBCATEGORIES, "product_category_key", CATEGORIES, "product_category_key"
    ),
)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned values for each foreign key.

    Rows are pre-aggregated by value to avoid hot keys in the join. Dates are compared at day granularity.
    """
    tables = dict(
        run_concurrently(
            spark,
            lambda dataset: (dataset, dataset.source_rows(spark, data_dir)),
            DATASETS,
        )
    )

    def get_join_key(dataset: Dataset, name: str) -> Column:
        return (read_date(name) if name in dataset.dates else F.col(name)).alias(
            "value"
        )

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key_counts_df = (
            tables[fk.dataset].groupBy(get_join_key(fk.dataset, fk.column)).count()
        )
        dimension_keys_df = (
            tables[fk.dimension]
            .select(get_join_key(fk.dimension, fk.key), F.lit(True).alias("known"))
            .distinct()
        )
        orphan_count = F.when(
            F.col("value").isNotNull() & F.col("known").isNull(), F.col("count")
        )
        return key_counts_df.join(dimension_keys_df, "value", "left").select(
            F.lit(fk.dataset.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            total("count").alias("row_count"),
            total(F.when(F.col("value").isNull(), F.col("count"))).alias("null_rows"),
            total(orphan_count).alias("orphan_rows"),
            F.count(orphan_count).alias("orphan_values"),
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS))


def dimension_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, customer and territory keys referenced by sales or returns but missing from their dimension.

    Serves as a backlog for dimension owners, showing how many rows reference each missing member and since when.
    """

    def read_references(fk: ForeignKey) -> DataFrame:
        fact_df = fk.dataset.source_rows(spark, data_dir)
        return fact_df.select(
            F.col(fk.column).alias("key_value"),
            "exported_at",
            F.lit(fk.dataset.name).alias("fact"),
        )

    def find_missing_members(dimension: Dataset) -> DataFrame:
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.dimension is dimension]
        referenced_keys_df = (
            union_all(map(read_references, foreign_keys))
            .where("key_value IS NOT NULL")
            .groupBy("key_value")
            .agg(
                F.count_if(F.col("fact") == SALES.name).alias("sales_rows"),
                F.count_if(F.col("fact") == RETURNS.name).alias("return_rows"),
                F.min("exported_at").alias("first_seen_at"),
                F.max("exported_at").alias("last_seen_at"),
            )
        )
        dimension_keys_df = dimension.source_rows(spark, data_dir).select(
            F.col(foreign_keys[0].key).alias("key_value")
        )
        return referenced_keys_df.join(dimension_keys_df, "key_value", "anti").select(
            F.lit(dimension.name).alias("dimension"), "*"
        )

    return union_all(map(find_missing_members, (PRODUCTS, CUSTOMERS, TERRITORIES)))


def sales_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with duplicate keys.

    ``conflict_kind`` is 'copy' for identical rows, 'resent' if only the file or export time
    differs, and 'changed' if the line's own values differ.
    """
    key = ["order_number", "order_line_item"]
    sales_df = (
        SALES.source_rows(spark, data_dir)
        .where(~is_missing_line_key())
        .withColumn("key_hash", F.xxhash64(*key))
    )
    # Duplicates are rare, so find them cheaply by counting key hashes and compare values only for those rows.
    duplicate_hashes_df = materialize(
        sales_df.groupBy("key_hash").count().where("count > 1"), "repeated-lines"
    )
    line_values = F.struct(*(name for name in ORDER_LINE_COLUMNS if name not in key))
    line_stats_df = (
        keep_matching(sales_df, duplicate_hashes_df, "key_hash")
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.size(F.collect_set("file_year")).cast("bigint").alias("file_count"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
            (F.min(line_values) != F.max(line_values)).alias("changed"),
        )
    )
    is_resent = (F.col("file_count") > 1) | (
        F.col("first_exported_at") != F.col("last_exported_at")
    )
    conflict_kind = (
        F.when(F.col("changed"), "changed").when(is_resent, "resent").otherwise("copy")
    )
    return (
        line_stats_df.where("row_count > 1")
        .withColumn("conflict_kind", conflict_kind)
        .drop("changed")
    )


def silver_recode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order numbers, SKUs and product names that multiple distinct source values map to."""
    recoded_columns = {
        "order_number": SALES,
        "product_sku": PRODUCTS,
        "product_name": PRODUCTS,
    }
    tables = {
        dataset: dataset.source_rows(spark, data_dir)
        for dataset in set(recoded_columns.values())
    }

    def find_collisions(name: str, dataset: Dataset) -> DataFrame:
        source_counts_df = (
            tables[dataset].where(F.col(name) != "").groupBy(name).count()
        )
        silver_values_df = source_counts_df.groupBy(
            dataset.derive()[name].alias("silver_value")
        ).agg(
            F.count("*").alias("source_values"),
            F.sum("count").alias("row_count"),
            F.min(name).alias("least_source"),
            F.max(name).alias("greatest_source"),
        )
        return silver_values_df.where("source_values > 1").select(
            F.lit(name).alias("column_name"), "*"
        )

    return union_all(
        find_collisions(name, dataset) for name, dataset in recoded_columns.items()
    )


def returns_match_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate returns against sales for each order and product.

    ``verdict`` is the first match among 'no_sale', 'before_order', 'over_returned' and 'ok'.
    """
    item_key = ["order_number", "product_key"]
    returns_df = RETURNS.source_rows(spark, data_dir).select(
        *item_key,
        F.zeroifnull("return_quantity").alias("returned_units"),
        read_date("return_date").alias("returned_on"),
    )
    sales_df = SALES.source_rows(spark, data_dir).select(
        *item_key,
        F.zeroifnull("order_quantity").alias("sold_units"),
        read_date("order_date").alias("ordered_on"),
    )
    # The union null-fills the other table's columns, so a unit sum is null exactly when that table lacks the item.
    items_df = aggregate_small_groups(
        union_all([returns_df, sales_df]).where(
            has_order_number() & F.col("product_key").isNotNull()
        ),
        item_key,
        *(F.sum(name).alias(name) for name in ("returned_units", "sold_units")),
        *(F.min(name).alias(name) for name in ("returned_on", "ordered_on")),
    )
    days_to_return = F.datediff("returned_on", "ordered_on")
    verdict = (
        F.when(F.col("sold_units").isNull(), "no_sale")
        .when(days_to_return < 0, "before_order")
        .when(F.col("returned_units") > F.col("sold_units"), "over_returned")
        .otherwise("ok")
    )
    return items_df.where("returned_units IS NOT NULL").select(
        *item_key,
        "returned_units",
        "sold_units",
        days_to_return.alias("days_to_return"),
        verdict.alias("verdict"),
    )
