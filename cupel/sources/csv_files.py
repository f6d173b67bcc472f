"""Lossless I/O for CSV with headers, preserving commas, quotes, backslashes, line breaks and surrounding spaces.

Files of any size are first divided into chunks of complete records, and all chunks are parsed the
same way. File size therefore affects only read parallelism, never the resulting rows.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.errors import (
    CupelError,
    HeaderMismatchError,
    MalformedRecordError,
    MissingDatasetError,
)
from cupel.functions.csv_records import (
    EXPORT_FIELD_PATTERN,
    split_csv_records,
    split_record,
    unquote,
    strip_byte_order_mark,
    strip_carriage_return,
)
from cupel.functions.evaluation import prevent_inlining
from cupel.functions.text import column, quote_name
from cupel.sources import storage
from cupel.sources.csv_pieces import MAX_RECORD_BYTES, CsvFiles
from cupel.sources.tables import create_local_df, list_source_files

ROWS_PER_PART = 200_000

_WRITE_OPTIONS = {
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate types for schema inference and their value patterns. Each type also accepts the values of the earlier
# types in its family. Timestamps with a time zone are inferred as strings.
_INTEGER, _DAY = r"[+-]?\d+", r"\d{4}-\d\d-\d\d"
_TYPE_FAMILIES = (
    {
        **dict.fromkeys(["int", "bigint", "decimal(38,0)"], _INTEGER),
        "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    },
    {"date": _DAY, "timestamp_ntz": _DAY + r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"},
    {"boolean": "(?i:true|false)"},
)
_TYPE_PATTERNS = {
    kind: pattern for family in _TYPE_FAMILIES for kind, pattern in family.items()
}

# Patterns for the common values of each type. A match guarantees that the value is valid and in range.
_STRICT_DATE_PATTERN = r"[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_STRICT_TYPE_PATTERNS = _TYPE_PATTERNS | {
    "int": r"[+-]?\d{1,9}+",
    "bigint": r"[+-]?\d{1,18}+",
    "decimal(38,0)": r"[+-]?\d{1,38}+",
    "date": _STRICT_DATE_PATTERN,
    "timestamp_ntz": _STRICT_DATE_PATTERN
    + r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?",
}

# Regex matching uses stack space for each field in the pattern, so wider records are always split into fields.
_MAX_PATTERN_FIELDS = 200

# Row count and maximum value length of the initial sample. It decides which type is tried first, never the result.
_OPENING_ROWS, _OPENING_LENGTH = 100, 100

_ERROR_MESSAGES = {
    HeaderMismatchError: "this file's header doesn't name the columns of its dataset: ",
    MalformedRecordError: "a record of this file doesn't fit the columns or their types: ",
}


def read_csv(
    spark: SparkSession,
    patterns: Sequence[str],
    schema: str | None = None,
    *,
    infer_types: bool = False,
) -> DataFrame:
    """Read all files under ``patterns`` as one dataset, regardless of extension. Empty fields become null.

    Without ``schema``, column names come from the header and all columns are strings, unless ``infer_types``
    is set, which costs an extra pass over the data. A file with a different header fails the job that reads it.
    """
    paths = [
        path for pattern in patterns for path in storage.glob_paths(spark, pattern)
    ]
    if not paths:
        raise MissingDatasetError(f"no CSV files at {', '.join(patterns)}")
    chunks_df = CsvFiles.below(spark, paths).pieces()
    if schema is None:
        schema = _read_header_schema(chunks_df)
        schema = _infer_schema(chunks_df, schema) if infer_types else schema
    return parse_chunks(chunks_df, schema)


def list_csv_files(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Return the paths of the files that ``read_csv`` would read, or an empty list if nothing matches."""
    paths = [
        path for pattern in patterns for path in storage.glob_paths(spark, pattern)
    ]
    return list_source_files(CsvFiles.below(spark, paths).listing) if paths else []


def parse_chunks(pieces: DataFrame, schema: str, *further: Column) -> DataFrame:
    """Parse the chunks from ``CsvFiles.pieces`` into rows, appending any ``further`` expressions over ``path``.

    Records end with LF or CRLF, empty lines after the header are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return _to_typed_rows(_parse_records(pieces), schema, *further)


def _to_typed_rows(records_df: DataFrame, schema: str, *further: Column) -> DataFrame:
    is_data_record, typed_columns = _build_parse_expressions(schema)
    return records_df.where(is_data_record).select(*typed_columns, *further)


@cache
def _record_columns() -> tuple[Column, ...]:
    """Build the record parsing expressions. Cached because building them takes longer than reading a small file."""
    text = F.make_valid_utf8(
        strip_byte_order_mark(F.concat("header", "content").cast("string"))
    )
    # Unquoting here rather than per column keeps the generated method small enough for the JVM to compile.
    unquoted = F.transform(split_record(F.col("record"), EXPORT_FIELD_PATTERN), unquote)
    values = F.when(F.col("record").contains('"'), unquoted).otherwise(
        F.split("record", ",")
    )
    fields = F.when(F.octet_length("record") < MAX_RECORD_BYTES, values)
    return (
        prevent_inlining(text).alias("text"),
        F.posexplode(split_csv_records(F.col("text"))).alias("number", "record"),
        strip_carriage_return(F.col("record")).alias("record"),
        prevent_inlining(fields).alias("fields"),
    )


def _parse_records(pieces: DataFrame, unless: Column | None = None) -> DataFrame:
    """Return each record's unquoted ``fields`` and its ``number`` within the chunk, where the header is 0.

    ``unless`` is a predicate on the raw ``record`` text. Matching data records are dropped before being split.
    """
    text, records, record, fields = _record_columns()
    non_empty_df = (
        pieces.select("path", text)
        .select("path", records)
        .where("number = 0 OR record NOT IN ('', '\\r')")
    )
    records_df = non_empty_df.select("path", "number", record)
    filtered_df = (
        records_df
        if unless is None
        else records_df.where((F.col("number") == 0) | ~unless)
    )
    return filtered_df.select("path", "number", fields)


@cache
def _build_parse_expressions(schema: str) -> tuple[Column, list[Column]]:
    """Build a filter that selects data records and raises on invalid ones, plus a typed expression per column."""
    struct_type = StructType.fromDDL(schema)
    messages = (
        F.concat(F.lit(message_prefix), "path", F.lit("\n"))
        for message_prefix in _ERROR_MESSAGES.values()
    )
    header_error, record_error = map(F.raise_error, messages)
    header_matches = F.lower(F.array_join("fields", "\n")) == F.lower(
        F.lit("\n".join(struct_type.names))
    )
    field_count_matches = F.size("fields") == len(struct_type)
    is_data_record = (
        F.when(
            F.col("number") == 0,
            F.when(field_count_matches & header_matches, False).otherwise(header_error),
        )
        .when(field_count_matches, True)
        .otherwise(record_error)
    )

    def parse_field(index: int, field: StructField) -> Column:
        text = F.get("fields", index)
        typed = (
            text
            if field.dataType == StringType()
            else F.coalesce(text.try_cast(field.dataType), record_error)
        )
        return F.when(text != "", typed).alias(field.name)

    return is_data_record, [
        parse_field(index, field) for index, field in enumerate(struct_type)
    ]


def _read_header_schema(pieces: DataFrame) -> str:
    """Build an all-string DDL schema from the first file's header."""
    header = _parse_records(pieces).where("number = 0").select("fields", "path").first()
    if header is None:
        raise MissingDatasetError(
            "the CSV files are empty, so their columns aren't known"
        )
    if header[0] is None:
        raise HeaderMismatchError(f"the header of {header.path} has broken quoting")
    name_counts = Counter(name.lower() for name in header[0])

    def make_unique_name(index: int, name: str) -> str:
        return (
            name
            if name and name_counts[name.lower()] == 1
            else f"{name or '_c'}{index}"
        )

    return ", ".join(
        f"{quote_name(make_unique_name(index, name))} string"
        for index, name in enumerate(header[0])
    )


def _infer_schema(pieces: DataFrame, string_schema: str) -> str:
    """Infer the narrowest type that fits all values of each column. All-null columns are strings.

    Later values can only widen the types sampled from the first rows, so each record is checked against those with
    one regex. Only records that fail are split, and only their mismatched values are tested against all types.
    """
    strings_df = parse_chunks(pieces, string_schema)
    columns = list(map(column, strings_df.columns))
    short_values_df = strings_df.select(
        *(F.when(F.length(text) <= _OPENING_LENGTH, text) for text in columns)
    )
    sample_types = _kinds_in(
        create_local_df(
            strings_df.sparkSession,
            short_values_df.take(_OPENING_ROWS),
            strings_df.schema,
        ),
        columns,
    )

    def null_if_parsable(text: Column, kinds: set[str]) -> Column:
        return (
            F.when(~_is_parsable_as(text, _widest_type(kinds)), text) if kinds else text
        )

    unmatched_df = _to_typed_rows(
        _parse_records(
            pieces, unless=_matches_inferred_types(F.col("record"), sample_types)
        ),
        string_schema,
    )
    additional_types = _kinds_in(
        unmatched_df, list(map(null_if_parsable, columns, sample_types))
    )
    inferred_types = map(_widest_type, map(set.union, sample_types, additional_types))
    return ", ".join(
        f"{quote_name(name)} {kind}"
        for name, kind in zip(strings_df.columns, inferred_types, strict=True)
    )


def _matches_inferred_types(
    record: Column, observed_types: Sequence[set[str]]
) -> Column:
    """Check by regex that ``record`` is well formed and would not widen any column's ``observed_types``."""

    def build_field_pattern(kinds: set[str]) -> str:
        pattern = _STRICT_TYPE_PATTERNS.get(_widest_type(kinds)) if kinds else ""
        return (
            EXPORT_FIELD_PATTERN
            if pattern is None
            else f'(?>"(?:{pattern})?"|(?:{pattern})?)'
        )

    if len(observed_types) > _MAX_PATTERN_FIELDS:
        return F.lit(False)
    return (F.octet_length(record) < MAX_RECORD_BYTES) & record.rlike(
        rf"\A{','.join(map(build_field_pattern, observed_types))}\z"
    )


def _kinds_in(rows: DataFrame, texts: Sequence[Column]) -> list[set[str]]:
    """For each column in ``texts``, collect the narrowest types of its values in ``rows``."""
    values_df = rows.select(F.posexplode(F.array(*texts))).dropna()
    narrowest_type = F.coalesce(
        *(
            F.when(_is_parsable_as(F.col("col"), kind), kind)
            for kind in [*_TYPE_PATTERNS, "string"]
        )
    )
    types_by_index = dict(
        values_df.groupBy("pos").agg(F.collect_set(narrowest_type)).collect()
    )
    return [set(types_by_index.get(index, [])) for index in range(len(texts))]


def _is_parsable_as(text: Column, kind: str) -> Column:
    if kind == "string":
        return F.lit(True)
    return text.rlike(rf"\A{_TYPE_PATTERNS[kind]}\z") & text.try_cast(kind).isNotNull()


def _widest_type(kinds: set[str]) -> str:
    family = next(
        (list(family) for family in _TYPE_FAMILIES if kinds and family.keys() >= kinds),
        None,
    )
    return max(kinds, key=family.index) if family else "string"


@contextmanager
def csv_errors_explained() -> Iterator[None]:
    """Wrap an action on CSV data, re-raising Spark's failure on a bad header or record as an error naming the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        # A streaming query exception omits its causes; only the underlying Java error lists them.
        trace = f"{error}\n{error.__context__}"
        for error_class, message_prefix in _ERROR_MESSAGES.items():
            if match := re.search(
                rf"USER_RAISED_EXCEPTION\] ({message_prefix}.*)", trace
            ):
                raise error_class(match[1]) from error
        if match := re.search(r"cupel\.errors\.CupelError: (.*)", trace):
            raise CupelError(match[1]) from error
        raise


def csv_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrameWriter:
    """Return a writer whose part files each have a header and round-trip losslessly through ``read_csv``."""
    # Casting to string preserves timestamp microseconds, which the CSV writer's default format drops.
    fields = {
        name: F.expr(f"string({quote_name(name)})")
        for name in rows.columns
        if name not in partition_by
    }
    if len(fields) == 1:
        # A null in a single-column file would be written as a blank line, which readers skip.
        fields = {name: F.coalesce(text, F.lit("")) for name, text in fields.items()}
    writer = rows.withColumns(fields).write.format("csv").partitionBy(*partition_by)
    return writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_part)


def write_chunks(pieces: DataFrame, output_path: str) -> None:
    """Write each chunk as a CSV file with a header to the new folder ``output_path``, without decoding or validation."""
    # The text writer appends a line feed to each value, so strip the chunk's trailing one.
    content = "substring(content, 1, length(content) - int(endswith(content, X'0A')))"
    text_df = pieces.selectExpr(f"string(header || {content})")
    with csv_errors_explained():
        text_df.write.option("maxRecordsPerFile", 1).text(output_path)
