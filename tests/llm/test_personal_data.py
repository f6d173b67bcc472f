"""Test PII detection and redaction. All addresses and numbers are synthetic test data."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.boosting import calibrate, find_min_cost_threshold, fit_trees, sigmoid
from cupel.llm.example_spans import generate_example_sentences
from cupel.llm.personal_data import (
    default_span_model,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_rule_based_spans_match_regex_reference(spark, model):
    rng = Random(0)
    fragments = "a|b.c|@|x@y.z|_|.|1.|025.|256|4111|1111 1111 1111|+1| |-|(5)|😀".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(800)]
    texts += ["1.2.3.4.5.6.7.8", "é 4111-1111-1111-1111 é", "a@b.c_d@e.f"]
    rows = collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, texts), model)
    )
    for row, text in zip(rows, texts, strict=True):
        expected_spans = [
            (kind, *match.span())
            for kind, pattern, is_valid in REFERENCE_RULES
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert sorted(span[:3] for span in row.spans if span.is_certain) == sorted(
            expected_spans
        )


def test_model_finds_held_out_spans_missed_by_rules(spark, model):
    sentences_df = generate_example_sentences(spark, 600, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(sentences_df, model).collect()
    expected_spans = {(row.text, *span) for row in rows for span in row.truth}
    rule_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if span.is_certain
    }
    model_spans = {
        (row.text, *span[:3])
        for row in rows
        for span in row.spans
        if not span.is_certain
    }
    assert len(rule_spans & expected_spans) / len(expected_spans) < 0.5
    assert len((rule_spans | model_spans) & expected_spans) / len(expected_spans) > 0.93
    assert len(model_spans & expected_spans) / len(model_spans) > 0.93


def test_redacts_personal_data_and_preserves_other_numbers(spark, model):
    cases = {
        "😀 Write to ann.lee@example.org.\nOr call (212) 555-0147!": "😀 Write to [EMAIL].\nOr call [PHONE]!",
        "bob [at] example [dot] com": "[EMAIL]",
        "both +1 (826) 555-0181 192.0.2.204 here": "both [PHONE] [IP] here",
        "two 4111111111111111 5500000000000004 cards": "two [CARD] [CARD] cards",
        "192.0.2.1@example.org\N{BYTE ORDER MARK}": "[EMAIL]\N{BYTE ORDER MARK}",
        "call 2125550147 about order 2125550148": "call [PHONE] about order 2125550148",
        "é 192.0.2.1, " * 3_000: "é [IP], " * 3_000,
    }
    non_pii_texts = [
        "On 2024-03-11 at 12:30:45 pi was 3.14159265.",
        "Version 2.0 of 1998-2004",
        "sum 9fa27310458821bc07",
    ]
    cases |= {
        text: text
        for text in [
            *non_pii_texts,
            *EDGE_CASE_TEXTS,
            "1 " * 20_000,
            "a." * 100_000 + "@",
        ]
    }
    redacted_rows = collect_sorted_by_id(
        redact_personal_data(create_documents_df(spark, cases), model)
    )
    assert [row.text for row in redacted_rows] == list(cases.values())


def test_finds_only_rule_based_spans_without_training_data(spark):
    model = fit_span_model(generate_example_sentences(spark, 0))
    redacted_df = redact_personal_data(
        create_documents_df(spark, ["a@example.org, call (212) 555-0147"]), model
    )
    assert redacted_df.first().text == "[EMAIL], call (212) 555-0147"


def test_tree_probabilities_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (6_000, 2)).astype(float)
    true_probabilities = np.where((features[:, 0] > 2) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(6_000) < true_probabilities
    trees = calibrate(
        fit_trees(features[:4_000], labels[:4_000], trees=5),
        features[4_000:],
        labels[4_000:],
    )
    probabilities = sigmoid(trees.log_odds(features))
    assert np.abs(probabilities - true_probabilities).mean() < 0.03
    assert (
        find_min_cost_threshold(probabilities, labels, 20)
        < 0.2
        < find_min_cost_threshold(probabilities, labels, 1)
    )
    scored_df = create_local_df(spark, features[:50], "a double, b double").select(
        F.expr(trees.probability_sql("ab"))
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(probabilities[:50])


def test_plan_has_no_python_udfs_or_shuffles(spark, model):
    texts_df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    plan = (
        redact_personal_data(texts_df, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_handles_edge_case_tables(spark, model):
    assert_handles_edge_case_tables(
        spark, lambda df: find_personal_data(df, model), ["spans"]
    )
