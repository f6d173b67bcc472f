"""Column expressions for parsing CSV records.

Spark's built-in reader drops or alters text depending on whether it splits a file, repairs stray quotes,
and requires one schema for all files. This module parses records the same way regardless of file size.

A quoted field extends to its closing quote, escapes inner quotes by doubling them, and preserves line
breaks. In exports, a quote anywhere else is a literal character, as in ``26" wheel``. In store
uploads such quotes are invalid, and each record must be a single line.

Possessive quantifiers keep matching linear and avoid stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UPLOAD_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
EXPORT_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'

# Matches up to the next unquoted line feed, or up to the opening quote of an unterminated field.
_RECORD_BODY_PATTERN = (
    rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,\n])")*+'
)


def split_csv_records(text: Column) -> Column:
    """Split an export's ``text`` into records, preserving carriage returns. The result may include empty records."""
    record_pattern = rf'(?s){_RECORD_BODY_PATTERN}(?:".*+)?'
    quote_aware_records = F.regexp_extract_all(text, F.lit(rf"({record_pattern})\n?"))
    return F.when(text.contains('"'), quote_aware_records).otherwise(
        F.split(text, "\n")
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether an export line ends inside a quoted field, meaning its record continues on the next line."""
    closing_pattern = f'{_QUOTED_TEXT_PATTERN}"' if starts_inside else ""
    return F.when(
        line.contains('"'), ~line.rlike(rf"\A{closing_pattern}{_RECORD_BODY_PATTERN}\z")
    ).otherwise(starts_inside)


def split_record(line: Column, field: str = UPLOAD_FIELD_PATTERN) -> Column:
    """Split ``line`` into raw fields, including their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({field}),"), 1
    )
    is_well_formed = line.rlike(rf"\A{field}(?:,{field})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field returned by ``split_record``."""
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark (BOM) from ``line``."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
