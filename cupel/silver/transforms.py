"""Derived column definitions for each silver dataset.

Each function maps column names to expressions, for use with ``DataFrame.withColumns`` after
dates are parsed. A new name adds a column and an existing name replaces it in place. Column
names are parameters, so sources with different headers can reuse the same rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.text import column, substring_before


def unchanged() -> dict[str, Column]:
    """Return no derived columns, for pass-through datasets."""
    return {}


def calendar_columns(
    date: str = "calendar_date", month: str = "month", year: str = "year"
) -> dict[str, Column]:
    """Extract the month (1 to 12) and year from the date column."""
    return {month: F.month(column(date)), year: F.year(column(date))}


def customer_columns(
    prefix: str = "prefix",
    first_name: str = "first_name",
    last_name: str = "last_name",
    full_name: str = "full_name",
) -> dict[str, Column]:
    """Build the full name by joining the non-null name parts with spaces. It is empty if all parts are null."""
    return {full_name: F.concat_ws(" ", *map(column, (prefix, first_name, last_name)))}


def product_columns(
    sku: str = "product_sku", name: str = "product_name"
) -> dict[str, Column]:
    """Truncate the SKU to its prefix and the product name to its first word."""
    return {
        sku: substring_before(column(sku), "-"),
        name: substring_before(column(name), " "),
    }


def sales_columns(
    order_number: str = "order_number",
    line_item: str = "order_line_item",
    quantity: str = "order_quantity",
    stock_date: str = "stock_date",
    multiply: str = "multiply",
) -> dict[str, Column]:
    """Replace "S" with "T" in the order number, cast the stock date to a timestamp, and multiply line item by quantity.

    The multiplication uses bigint to avoid overflow, because a quantity can be a scanned code above one billion.
    """
    return {
        order_number: F.replace(column(order_number), F.lit("S"), F.lit("T")),
        stock_date: column(stock_date).cast("timestamp_ntz"),
        multiply: column(line_item).cast("bigint") * column(quantity),
    }
