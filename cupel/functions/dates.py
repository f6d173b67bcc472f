"""Column expressions for parsing and working with source dates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two source date formats: M/d/yyyy and yyyy-MM-dd. Year 0000 is rejected.
MONTH_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_date(text: Column | str, date_format: str | None = None) -> Column:
    """Parse ``text`` as a date, returning null for malformed strings and nonexistent dates.

    ``date_format`` is a Spark pattern such as 'dd.MM.yyyy'. If omitted, the two default formats are
    normalised and cast, which is independent of the session's time zone, parser policy and ANSI mode.
    """
    text = F.col(text) if isinstance(text, str) else text
    if date_format:
        return F.try_to_date(text, date_format)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    year_first = F.when(
        text.rlike(MONTH_FIRST_PATTERN), F.concat_ws("-", year, month, day)
    ).when(text.rlike(YEAR_FIRST_PATTERN), text)
    return year_first.try_cast("date")


def is_unreadable_date(text: Column, date_format: str | None = None) -> Column:
    """Return whether ``text`` is an unparseable date. Null and empty strings count as missing, not unparseable."""
    return text.isNotNull() & (text != "") & read_date(text, date_format).isNull()


def month_start(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert ``date_col`` to an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_in_unix_days(date_col: str, unix_days: Collection[int]) -> Column:
    """Return whether ``date_col`` is in ``unix_days`` (days since the Unix epoch). Supports predicate pushdown."""
    dates_sql = ", ".join(f"date_from_unix_date({day:d})" for day in sorted(unix_days))
    return F.expr(f"{date_col} IN ({dates_sql})") if dates_sql else F.lit(False)
