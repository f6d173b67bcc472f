"""Gold view that unions the order lines from annual files and store uploads."""

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze.upload_checks import find_duplicate_files
from cupel.bronze.uploads import read_upload_lines
from cupel.datasets import ORDER_LINE_COLUMNS, SALES
from cupel.gold.views import GoldSchema
from cupel.operators.lookup import drop_matching
from cupel.silver.layer import SilverLayer
from cupel.silver.uploads import UPLOADED_SALES, load_uploads
from cupel.sources.scratch import materialize

VIEW = "all_sales"

# Maps each value of the view's ``origin`` column to its source folder in silver.
ORIGINS = {"annual": SALES.name, "upload": UPLOADED_SALES}


def drop_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Drop the lines of files that duplicate an earlier upload under a different name."""
    duplicates_df = (
        find_duplicate_files(lines_df).where("is_duplicate").select("file_url")
    )
    return drop_matching(
        lines_df, materialize(duplicates_df, "duplicate-files"), "file_url"
    )


def publish_all_sales(silver: SilverLayer, gold: GoldSchema) -> DataFrame:
    """Publish the union of silver's annual and uploaded sales. Filtering on ``origin`` prunes the other scan."""
    columns = ", ".join([*ORDER_LINE_COLUMNS, "multiply"])
    selects = (
        f"SELECT '{origin}' AS origin, {columns} FROM {gold.folder_scan(silver.folder(name).current())}"
        for origin, name in ORIGINS.items()
    )
    gold.define(VIEW, " UNION ALL ".join(selects))
    return gold.read(VIEW)


def gold_all_sales(
    spark: SparkSession, data_dir: str, silver: str | None = None
) -> DataFrame:
    """Load annual sales and deduplicated upload files into silver, and publish their order lines as one view."""
    layer = SilverLayer(spark, silver)
    layer.load_tables(data_dir, [SALES])
    load_uploads(drop_duplicate_files(read_upload_lines(spark, data_dir)), layer)
    return publish_all_sales(layer, GoldSchema(spark))
