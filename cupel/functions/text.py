"""Locale-independent string helpers that don't trim or normalise their input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str) -> str:
    """Quote ``text`` as an SQL string literal, for statements that don't support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters that file headers may contain."""
    return F.col(quote_name(name))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def substring_before(text: Column, separator: str) -> Column:
    """Return the substring before the first ``separator``, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)
