"""Column expressions shared by the corpus operators. They run in the JVM, in near-linear time in the text length."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def text_or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` to ``df`` as top-level columns, replacing any with the same name."""
    temp_column = make_temp_column_name("result")
    temp_df = df.withColumn(temp_column, struct_column)
    return (
        temp_df.drop(*temp_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of the array ``values`` with ``combine``, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return bind_once(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(array))), array, scan_step
        ),
    )


def _log2(count: Column) -> Column:
    return F.log2(F.greatest(count, F.lit(1))).cast("int")


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as structs of ``start``, ``end`` and ``value``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def record(**fields: Column) -> Column:
    """Build a struct column from the named ``fields``."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def encode_code_points(text: Column) -> Column:
    """Encode ``text`` as fixed-width UTF-32, so that ``slice_code_points`` does not have to scan from the start."""
    return F.encode(text, "UTF-32")


def slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the substring from ``start`` to ``end`` (exclusive) from the output of ``encode_code_points``."""
    offset = F.greatest(start, F.lit(0))
    return F.decode(
        F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(encoded, offset * 4 + 1, (end - offset) * 4),
        ),
        "UTF-32",
    )
