"""Tests for the k-nearest-neighbour quality classifier, using held-out texts and a brute-force reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.quality import (
    _QUANTIZATION_SCALE,
    _project_to_latent_space,
    fit_quality_model,
    compute_knn_scores,
    score_quality,
    term_vectors,
)
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    create_documents_with_ids,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(seed, count):
    """Yield (text, label) pairs: 1 for clean prose, 0 for prose corrupted in one of four ways."""
    rng = Random(seed)
    corruptions = [
        lambda words: "### ".join(words),
        lambda words: " | ".join(words),
        lambda words: " ".join(words).upper(),
        lambda words: " ".join(words[:3] * (len(words) // 3)),
    ]
    for i in range(count):
        words = generate_words(rng, rng.randint(30, 300), rng.choice(["en", "es"]))
        yield (" ".join(words), 1) if i % 3 else (rng.choice(corruptions)(words), 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 500), strict=True)
    return fit_quality_model(
        create_documents_df(spark, texts),
        create_local_df(spark, enumerate(labels), LABELS_SCHEMA),
        max_examples=400,
    )


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = zip(*generate_labelled_texts(1, 200), strict=True)
    scored_rows = collect_sorted_by_id(
        score_quality(create_documents_df(spark, texts), model)
    )
    assert len(model.labels) == 400
    assert (
        np.mean(
            [
                row.predicted == label
                for row, label in zip(scored_rows, labels, strict=True)
            ]
        )
        >= 0.98
    )


def test_votes_are_weighted_by_cosine_similarity_and_include_ties(model):
    duplicated_examples = np.vstack([model.examples, model.examples])
    noisy_model = model._replace(
        examples=duplicated_examples,
        labels=np.random.default_rng(0).integers(0, 2, len(duplicated_examples)),
    )
    texts = pa.array([text for text, _ in generate_labelled_texts(2, 20)])
    vectors = _project_to_latent_space(term_vectors(texts), model.projection)
    for vector, score in zip(
        vectors, compute_knn_scores(texts, noisy_model, 5, 0.05), strict=True
    ):
        cosines = [
            sum(int(a) * int(b) for a, b in zip(vector, example, strict=True))
            for example in duplicated_examples
        ]
        threshold = sorted(cosines)[-5]
        votes = [
            (cosine, label)
            for cosine, label in zip(cosines, noisy_model.labels, strict=True)
            if cosine >= threshold
        ]
        assert len(votes) > 5
        dot_products, labels = np.array(votes).T
        assert score == pytest.approx(
            np.average(
                labels, weights=np.exp(dot_products / _QUANTIZATION_SCALE**2 / 0.05)
            )
        )


def test_nearest_neighbours_outweigh_distant_majority_class(spark):
    majority_texts, minority_texts = (
        [sep.join(generate_words(Random(seed), 200)) for seed in range(50)]
        for sep in (" ", " | ")
    )
    labels_df = create_local_df(spark, enumerate([1] * 40 + [0] * 2), LABELS_SCHEMA)
    imbalanced_model = fit_quality_model(
        create_documents_df(spark, majority_texts[:40] + minority_texts[40:42]),
        labels_df,
    )
    scored_rows = collect_sorted_by_id(
        score_quality(
            create_documents_df(spark, majority_texts[42:] + minority_texts[42:]),
            imbalanced_model,
        )
    )
    assert [row.predicted for row in scored_rows] == [1] * 8 + [0] * 8


def test_long_text_is_scored_without_truncation(model):
    clean_text = " ".join(generate_words(Random(0), 2_000))
    corrupted_text = clean_text + " ### ".join(generate_words(Random(1), 40_000))
    prefix_score, full_score = compute_knn_scores(
        pa.array([clean_text[:2_000], corrupted_text]), model, 15
    )
    assert prefix_score > 0.5 > full_score


def test_texts_without_words_score_zero(spark, model):
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), model)
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


def test_ignores_invalid_labels_and_averages_conflicting_labels(spark):
    documents_df = create_documents_with_ids(
        spark, [(1, "a b c"), (1, "a b c"), (2, "d"), (None, "e")]
    )
    labels_df = create_local_df(
        spark,
        [(1, 1), (1, 1), (1, 0), (2, None), (2, 7), (3, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert (
        score_quality(
            documents_df.where("doc_id = 1"), fit_quality_model(documents_df, labels_df)
        )
        .first()
        .score
        == 0.5
    )
    assert {
        row.score
        for row in score_quality(
            documents_df, fit_quality_model(documents_df, labels_df.limit(0))
        ).collect()
    } == {0}


def test_handles_edge_case_tables(spark, model):
    assert_handles_edge_case_tables(
        spark, lambda df: score_quality(df, model), ["score", "predicted"]
    )
