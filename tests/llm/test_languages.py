"""Test language identification on held-out texts in closely related synthetic languages."""

from random import Random

import numpy as np
import pytest

from cupel.llm.languages import fit_language_model, identify_languages
from cupel.llm.svm import fit_svm
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    generate_prose,
)

SCHEMA = "doc_id bigint, text string, lang string"


def generate_labelled_texts(seed, count):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 2, 1, 1], k=count)
    return [
        (doc_id, generate_prose(rng, rng.randint(8, 80), language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "en"), (-1, "no label", None), (-2, "123", "zz")]
    return fit_language_model(
        create_local_df(
            spark, generate_labelled_texts(0, 900) + edge_case_rows, SCHEMA
        ),
        examples_per_language=100,
    )


def test_fits_pairwise_svms_between_and_within_families(model):
    assert model.families == [["en", "nl"], ["es", "pt"], ["xx"]]
    assert [len(model.between), *map(len, model.within)] == [3, 1, 1, 0]


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = identify_languages(
        create_local_df(spark, generate_labelled_texts(1, 500), SCHEMA), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99
    assert all(0 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_spanish = generate_prose(Random(0), 2_000) + generate_prose(
        Random(0), 50_000, "es"
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [mostly_spanish, "12 ٣ 😀 _", *EDGE_CASE_TEXTS]),
            model,
        )
    )
    assert predictions[0].lang_pred == "es"
    assert [
        i
        for i, row in enumerate(predictions)
        if (row.lang_pred, row.score) == ("und", 0)
    ] == [1, 2, 3, 4, 6]


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([(1, "one", "en"), (1, "one", "en")], "en")]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = fit_language_model(create_local_df(spark, rows, SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, ["text"]), model)
        .first()
        .lang_pred
        == expected
    )


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        create_local_df(spark, [(1, "same", "nl"), (2, "same", "en")], SCHEMA)
    )
    assert identify_languages(create_documents_df(spark, ["same"]), model).first()[
        2:
    ] == ("en", 0.5)


def test_svm_converges_to_minimum_loss():
    features = np.random.default_rng(0).normal(size=(300, 6))
    labels = np.sign(features[:, 0] + features[:, 1] * features[:, 2])
    weights = fit_svm(features, labels, 1.0)
    gradient = (
        weights
        - 2 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
    )
    assert np.abs(gradient).max() < 0.2


def test_handles_edge_case_tables(spark, model):
    assert_handles_edge_case_tables(
        spark, lambda df: identify_languages(df, model), ["lang_pred", "score"]
    )
