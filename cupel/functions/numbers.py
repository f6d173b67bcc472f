"""Numeric parsing and null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``. Return null on other input or overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(data_type)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 if the input is empty or all null."""
    return F.coalesce(F.sum(values), F.lit(0))
