"""Gold view of the product hierarchy."""

from pyspark.sql import DataFrame

from cupel.datasets import CATEGORIES, PRODUCTS, SUBCATEGORIES
from cupel.gold.views import GoldSchema
from cupel.silver.layer import SilverLayer

VIEW = "product_hierarchy"

# Products are counted before the join, so only one row per subcategory is shuffled.
HIERARCHY_SQL = """
    SELECT
        coalesce(s.product_category_key, c.product_category_key) AS product_category_key,
        c.category_name,
        s.product_subcategory_key,
        s.subcategory_name,
        coalesce(p.product_count, 0) AS product_count
    FROM {subcat} AS s
    FULL JOIN {categories} AS c ON c.product_category_key = s.product_category_key
    LEFT JOIN (
        SELECT product_subcategory_key, count(*) AS product_count FROM {products} GROUP BY product_subcategory_key
    ) AS p ON p.product_subcategory_key = s.product_subcategory_key
"""


def publish_hierarchy(
    bronze_root: str, silver: SilverLayer, gold: GoldSchema
) -> DataFrame:
    """Load categories into silver and publish a view joining them to silver's subcategories and product counts.

    The full outer join keeps subcategories with an unknown category and categories with no subcategories.
    """
    silver.load(CATEGORIES, CATEGORIES.bronze_rows(silver.spark, bronze_root))
    scans = {
        dataset.name: gold.folder_scan(silver.folder(dataset.name).current())
        for dataset in (CATEGORIES, SUBCATEGORIES, PRODUCTS)
    }
    gold.define(VIEW, HIERARCHY_SQL.format(**scans))
    return gold.read(VIEW)
