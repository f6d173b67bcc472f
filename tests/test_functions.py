"""Edge case tests for column expressions and silver transformations."""

import csv
import io
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.datasets import CALENDAR, CUSTOMERS, PRODUCTS, SALES
from cupel.functions.csv_records import split_record, unquote
from cupel.functions.dates import is_unreadable_date, read_date
from cupel.functions.numbers import parse_integer
from cupel.functions.text import ascii_lower, quote_name, quote_sql_literal
from cupel.sources.tables import create_local_df
from tests.awkward_tables import INT_MAX, UNPARSABLE_DATES
from tests.helpers import sale, create_sales_df


def evaluate(spark, column_fn, texts) -> list:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def field_values(line):
    return F.transform(split_record(line), unquote)


def test_parses_both_date_formats_across_full_year_range(spark):
    expected_dates = {
        "1/2/2015": date(2015, 1, 2),
        "02/29/2024": date(2024, 2, 29),
        "2001-09-21": date(2001, 9, 21),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    assert evaluate(spark, read_date, expected_dates) == list(expected_dates.values())


def test_unparsable_dates_return_null_and_are_flagged_unless_empty(spark):
    assert set(evaluate(spark, read_date, UNPARSABLE_DATES)) == {None}
    assert evaluate(spark, is_unreadable_date, UNPARSABLE_DATES) == [
        bool(text) for text in UNPARSABLE_DATES
    ]


def test_parse_integer_requires_ascii_digits_within_type_range(spark):
    valid_cases = {"7": 7, "-0": 0, "0" * 30 + "5": 5, str(-INT_MAX - 1): -INT_MAX - 1}
    cases = valid_cases | dict.fromkeys(
        [str(INT_MAX + 1), "+1", " 1", "1\n", "1.0", "-", "", "٣"]
    )
    assert evaluate(spark, lambda text: parse_integer(text, "int"), cases) == list(
        cases.values()
    )


def test_lowercases_only_ascii_letters(spark):
    assert evaluate(spark, ascii_lower, ["AbÇ\N{KELVIN SIGN}"]) == [
        "abÇ\N{KELVIN SIGN}"
    ]


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    raw_text = "it's `a`.b \\n"
    assert spark.sql(
        f"SELECT {quote_sql_literal(raw_text)} AS {quote_name(raw_text)}"
    ).first().asDict() == {raw_text: raw_text}


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\n\N{CANOE}', max_size=5), min_size=1, max_size=5),
        min_size=1,
        max_size=30,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    def serialize_record(record: list[str]) -> str:
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, field_values, map(serialize_record, records)) == records


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Deliberately malformed CSV lines.
    assert (
        evaluate(
            spark,
            split_record,
            ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"b""'],
        )
        == [None] * 7
    )


def test_split_record_handles_very_long_records(spark):
    line = ",".join(['"' + 'a""' * 50_000 + '"', *["b"] * 50_000])
    assert evaluate(spark, field_values, [line]) == [['a"' * 50_000, *["b"] * 50_000]]


def test_calendar_adds_month_and_year_and_keeps_unparsable_rows(spark):
    calendar_df = CALENDAR.to_silver(
        create_local_df(spark, [("12/31/2016",), ("13/45/2015",)], CALENDAR.schema)
    )
    assert calendar_df.collect() == [(date(2016, 12, 31), 12, 2016), (None, None, None)]


def test_full_name_skips_missing_parts_and_ignores_header_case(spark):
    # These names are fictional.
    names = [
        ("Mx", "Ola", "Fen"),
        (None, "Ola ", "NULL"),
        ("", None, "Fen"),
        (None, None, None),
    ]
    customers_df = CUSTOMERS.to_silver(
        create_local_df(
            spark, names, "PREFIX string, First_Name string, last_name string"
        )
    )
    assert [row.full_name for row in customers_df.collect()] == [
        "Mx Ola Fen",
        "Ola  NULL",
        "Fen",
        "",
    ]


def test_product_sku_and_name_are_truncated_at_first_separator(spark):
    rows = [("TA-10-L", "Dome Tent 2"), ("PLAIN", "a\tb"), ("-x", " x"), ("", None)]
    products_df = PRODUCTS.to_silver(
        create_local_df(spark, rows, "product_sku string, product_name string")
    )
    assert products_df.collect() == [
        ("TA", "Dome"),
        ("PLAIN", "a\tb"),
        ("", ""),
        (None, None),
    ]


def test_sales_transform_recodes_order_number_and_multiplies_without_overflow(spark):
    sales_df = create_sales_df(
        spark,
        sale(
            order_number="SOS-s ",
            stock_date="9/21/2001",
            order_line_item=INT_MAX,
            order_quantity=INT_MAX,
        ),
        sale(order_number="", stock_date="7/4/23", order_quantity=None),
    )
    assert SALES.to_silver(sales_df).select(
        "order_number", "stock_date", "multiply"
    ).collect() == [
        ("TOT-s ", datetime(2001, 9, 21), INT_MAX**2),
        (None, None, None),
    ]
