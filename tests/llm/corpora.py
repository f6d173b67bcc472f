"""Small synthetic corpora and edge-case assertions shared by the operator tests."""

from collections.abc import Callable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.sources.tables import create_local_df

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "en": "th er an in ing st wh ly en",
    "nl": "ij er an in ing st oo aa en",
    "es": "ci ón os ra ll ue do ña que",
    "pt": "ci ão os ra lh ue do nha que",
    "xx": "ку ра ни то жи ве",
}

UNUSUAL_CHARACTERS = "\N{BYTE ORDER MARK}😀 é\N{NO-BREAK SPACE}漢字"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    UNUSUAL_CHARACTERS,
    "a " * 3_000,
    "b" * 200_000,
]


def generate_words(rng: Random, count: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, count: int, language: str = "en") -> str:
    return " ".join(generate_words(rng, count, language))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def assert_handles_edge_case_tables(
    spark: SparkSession, operator: Callable, output_columns: Sequence[str]
) -> None:
    """Assert that duplicate rows, null IDs and any extra columns are preserved, and empty input returns no rows."""
    passthrough_columns = [
        "a.b",
        "row",
        "node",
        "hash",
        "holder",
        "digest",
        "result",
        "size",
        "value",
        "start",
        "kind",
    ]
    input_df = create_documents_with_ids(
        spark, [(1, "one two"), (1, "one two"), (None, "one two"), (2, None)]
    )
    input_df = input_df.withColumns(
        {
            name: F.lit("mine")
            for name in [*passthrough_columns, *map(str.upper, output_columns)]
        }
    )
    result_df = operator(input_df)
    assert sorted(name.lower() for name in result_df.columns) == sorted(
        name.lower() for name in input_df.columns
    )
    result_rows = [row.asDict() for row in result_df.collect()]
    assert len(result_rows) == 4
    assert all(
        row[name] == "mine" for row in result_rows for name in passthrough_columns
    )
    assert all(row[name] != "mine" for row in result_rows for name in output_columns)
    assert operator(input_df.limit(0)).collect() == []
