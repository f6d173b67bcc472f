"""Dataset definitions: names, storage locations, schemas and silver transformations.

This is the single source of truth for the names and paths used by readers, writers and views.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from pathlib import Path
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession

from cupel.errors import MissingDatasetError
from cupel.functions.dates import read_date
from cupel.functions.text import column, empty_to_null
from cupel.silver import transforms
from cupel.sources import storage
from cupel.sources.csv_files import parse_chunks, read_csv
from cupel.sources.csv_pieces import CsvFiles
from cupel.sources.tables import read_table, create_local_df, table_path


@dataclass(frozen=True)
class Dataset:
    """Definition of a dataset across the bronze, silver and gold layers.

    Attributes:
        name: the name of its silver folder and gold view.
        table: the source table name or a glob pattern. The table is exported as
            ``<table>.csv``, or ``<table>_<year>.csv`` per year.
        bronze_folder: the bronze folder name, or a glob pattern matching several folders.
        schema: the export's schema as a DDL string; None to infer it from the files.
        dates: the columns that contain date strings.
        date_format: their Spark datetime pattern; None for M/d/yyyy or yyyy-MM-dd.
        derive: returns the column expressions to add or replace in silver.
        served: False if the standard load reads the dataset without publishing it.
        grows: True if the export is append-only, so the daily load appends its new records.
        on_purge: whether a purged account's rows are deleted or only have their ``customer_key`` cleared.
    """

    name: str
    table: str
    bronze_folder: str
    schema: str | None = None
    dates: tuple[str, ...] = ()
    date_format: str | None = None
    derive: Callable[[], dict[str, Column]] = transforms.unchanged
    served: bool = True
    grows: bool = False
    on_purge: Literal["remove", "detach"] | None = None

    def date_text_columns(self, df: DataFrame) -> list[str]:
        """Return the date columns of ``df`` that are still strings, matching names case-insensitively."""
        date_columns = {name.lower() for name in self.dates}
        return [
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name.lower() in date_columns
        ]

    def typed_columns(self, df: DataFrame) -> dict[str, Column]:
        """Return expressions that parse the date strings in ``df`` and convert other empty strings to null."""
        date_columns = self.date_text_columns(df)
        return {
            name: (
                read_date(column(name), self.date_format)
                if name in date_columns
                else empty_to_null(column(name))
            )
            for name, data_type in df.dtypes
            if data_type == "string"
        }

    def to_silver(self, df: DataFrame) -> DataFrame:
        """Apply the silver transformations to source data, preserving all rows and any extra columns."""
        return df.withColumns(self.typed_columns(df)).withColumns(self.derive())

    def is_exported_as(self, url: str) -> bool:
        """Return whether the file name in ``url`` matches an export of the dataset's table."""
        file_name = url.rpartition("/")[2]
        name_without_year = re.sub(r"_-?\d+\.csv\Z", ".csv", file_name)
        return any(
            fnmatchcase(candidate, f"{self.table}.csv")
            for candidate in (file_name, name_without_year)
        )

    def bronze_pattern(self, bronze_root: str) -> str:
        """Return the glob pattern for the dataset's folders under ``bronze_root``."""
        return storage.join(storage.literal(bronze_root), self.bronze_folder)

    def bronze_rows(self, spark: SparkSession, bronze_root: str) -> DataFrame:
        """Read all of the dataset's bronze folders into one DataFrame, inferring the schema if none is declared."""
        return read_csv(
            spark, [self.bronze_pattern(bronze_root)], self.schema, infer_types=True
        )

    def file_rows(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the CSV files at or under ``paths``, without glob expansion."""
        if self.schema is None:
            return read_csv(
                spark, [storage.literal(path) for path in paths], infer_types=True
            )
        return (
            parse_chunks(CsvFiles.below(spark, paths).pieces(), self.schema)
            if paths
            else self.no_rows(spark)
        )

    def source_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw dataset from its Parquet table in ``data_dir``, falling back to its bronze folders there."""
        if storage.exists(spark, table_path(data_dir, self.table)):
            return read_table(spark, data_dir, self.table, self.schema)
        return self.bronze_rows(spark, data_dir)

    def silver_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``source_rows`` and apply the silver transformations."""
        return self.to_silver(self.source_rows(spark, data_dir))

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared source schema."""
        return create_local_df(spark, [], self.schema)


CALENDAR = Dataset(
    name="calendar",
    table="raw_calendar",
    bronze_folder="Shop_Calendar",
    schema="calendar_date string",
    dates=("calendar_date",),
    derive=transforms.calendar_columns,
)
CUSTOMERS = Dataset(
    name="customers",
    table="raw_customers",
    bronze_folder="Shop_Customers",
    schema=(
        "customer_key bigint, prefix string, first_name string, last_name string, birth_date string, "
        "email_address string, loyalty_card string, annual_income int, occupation string, remarks string"
    ),
    dates=("birth_date",),
    derive=transforms.customer_columns,
    on_purge="remove",
)
CATEGORIES = Dataset(
    name="categories",
    table="raw_categories",
    bronze_folder="Shop_Categories",
    schema="product_category_key bigint, category_name string",
    served=False,
)
SUBCATEGORIES = Dataset(
    name="subcat",
    table="raw_subcategories",
    bronze_folder="Subcategory_List",
    schema="product_subcategory_key bigint, subcategory_name string, product_category_key bigint",
)
PRODUCTS = Dataset(
    name="products",
    table="raw_products",
    bronze_folder="Shop_Products",
    schema=(
        "product_key bigint, product_subcategory_key bigint, product_sku string, product_name string, "
        "product_description string, product_color string, product_cost decimal(10,2), "
        "product_price decimal(10,2), replaced_by_key bigint"
    ),
    derive=transforms.product_columns,
)
RETURNS = Dataset(
    name="returns",
    table="raw_returns",
    bronze_folder="Shop_Returns",
    schema=(
        "return_date string, territory_key bigint, product_key bigint, return_quantity int, "
        "order_number string, return_note string, exported_at timestamp_ntz"
    ),
    dates=("return_date",),
    grows=True,
)
TERRITORIES = Dataset(
    name="territories",
    table="raw_territories",
    bronze_folder="Shop_Territories",
    schema="sales_territory_key bigint, region string, country string, continent string",
)

# Order line columns shared by the annual files and the store uploads.
ORDER_LINE_COLUMNS = {
    "order_number": "string",
    "order_line_item": "int",
    "order_date": "string",
    "stock_date": "string",
    "product_key": "bigint",
    "customer_key": "bigint",
    "territory_key": "bigint",
    "order_quantity": "int",
}
SALES = Dataset(
    name="sales",
    table="raw_sales",
    bronze_folder="Sales_*",
    schema=", ".join(
        [
            *map(" ".join, ORDER_LINE_COLUMNS.items()),
            "file_year int",
            "exported_at timestamp_ntz",
        ]
    ),
    dates=("order_date", "stock_date"),
    derive=transforms.sales_columns,
    grows=True,
    on_purge="detach",
)

DATASETS = (
    CALENDAR,
    CUSTOMERS,
    CATEGORIES,
    SUBCATEGORIES,
    PRODUCTS,
    RETURNS,
    TERRITORIES,
    SALES,
)
SERVED_DATASETS = tuple(dataset for dataset in DATASETS if dataset.served)

_TRANSFORMS = {
    "unchanged": transforms.unchanged,
    "calendar": transforms.calendar_columns,
    "customers": transforms.customer_columns,
    "products": transforms.product_columns,
    "sales": transforms.sales_columns,
}


def filter_served_datasets(datasets: Sequence[Dataset]) -> list[Dataset]:
    """Return the datasets that have a silver folder and a gold view."""
    return [dataset for dataset in datasets if dataset.served]


def get_dataset_by_name(name: str, datasets: Sequence[Dataset]) -> Dataset:
    """Return the served dataset named ``name``, or raise ``MissingDatasetError``."""
    for dataset in filter_served_datasets(datasets):
        if dataset.name == name:
            return dataset
    raise MissingDatasetError(f"no served dataset is called {name}")


def read_definitions(path: str) -> tuple[Dataset, ...]:
    """Load dataset definitions from a local JSON file, for sources with custom folders or headers.

    The file is an array of objects with the attributes of ``Dataset``. Instead of ``derive``,
    ``transform`` names a built-in transformation and ``columns`` supplies its column names.
    """
    datasets = []
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        derive = partial(
            _TRANSFORMS[entry.pop("transform", "unchanged")], **entry.pop("columns", {})
        )
        datasets.append(
            Dataset(dates=tuple(entry.pop("dates", ())), derive=derive, **entry)
        )
    return tuple(datasets)
