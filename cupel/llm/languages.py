"""Hierarchical language identification: predict the family first, then the language within that family.

Both levels use one-vs-one voting with linear support vector machines (SVMs). An SVM trained on just two
related languages can focus on the features that distinguish them.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.batches import with_batch_columns, pack_text_bytes
from cupel.llm.columns import text_or_empty
from cupel.llm.sampling import compute_oversampling_fraction, hash_to_uniform
from cupel.llm.svm import fit_svm
from cupel.llm.terms import (
    compute_term_frequencies,
    pack_vectors,
    l2_normalize_rows,
    unpack_vectors,
    with_term_vectors,
)
from cupel.sources.scratch import materialize
from cupel.sources.tables import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages. All unlisted languages form one additional family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

MAX_NGRAM_LENGTH = 4
_TERM_BITS = 12
NUM_FEATURES = 1 << _TERM_BITS

_LETTERS_AND_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Languages grouped by family, with one row of SVM weights per family pair and per language pair in a family."""

    families: list[list[str]]
    between: np.ndarray
    within: list[np.ndarray]


def fit_language_model(
    documents: DataFrame,
    *,
    examples_per_language: int = 2_000,
    cost: float = 10.0,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``examples_per_language`` full texts per language, sampled by a hash of id and text.

    Each SVM is fitted in its own task, on at most that many examples per class. Rows with a
    null language or no letters are ignored, and duplicate rows count once.
    """
    labelled_df = documents.select(
        id_column, language_column, text_or_empty(text_column)
    ).toDF("id", "language", "text")
    examples = _sample_training_vectors(
        labelled_df.where("language IS NOT NULL"), examples_per_language
    )
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str | None, list[str]] = {}
    for language in sorted(
        row.language for row in examples.select("language").distinct().collect()
    ):
        languages_by_family.setdefault(family_by_language.get(language), []).append(
            language
        )

    groups = list(languages_by_family.values())
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [
        (set_index, pair)
        for set_index, classes in enumerate(class_sets)
        for pair in combinations(classes, 2)
    ]
    weights = _fit_pairwise_svms(
        examples, [pair for _, pair in class_pairs], examples_per_language, cost
    )
    pair_counts = Counter(set_index for set_index, _ in class_pairs)
    between, *within = np.split(
        weights,
        np.cumsum(
            [pair_counts[set_index] for set_index in range(len(groups))], dtype=int
        ),
    )
    return LanguageModel(groups, between, within)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a confidence ``score`` from 0 to 1.

    The class with the most votes wins, with ties broken by margin and then by name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. All rows are preserved, and existing output columns are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array, has_letter: pa.Array) -> dict:
        return _predict_languages(
            gram_vectors(texts),
            has_letter.to_numpy(False),
            LanguageModel(*broadcast_model.value),
        )

    text = text_or_empty(text_column)
    return with_batch_columns(
        documents,
        predict,
        "lang_pred string, score double",
        F.make_valid_utf8(text),
        _has_letter(text),
    )


def gram_vectors(texts: pa.Array) -> np.ndarray:
    """Vectorize lower-cased texts as hashed n-grams of 2 to ``MAX_NGRAM_LENGTH`` bytes, ignoring digits and punctuation."""
    padding = " " * MAX_NGRAM_LENGTH
    data, offsets = pack_text_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), "")
    )
    letters = np.frombuffer(
        (data + padding.encode()).translate(_LETTERS_AND_SPACES), np.uint8
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # An n-gram starts within a word or at the space before one.
    is_start = (letters[: len(rows)] != 0x20) | (letters[1 : len(rows) + 1] != 0x20)
    rows = rows[is_start]
    ngrams = np.ndarray(len(is_start), "<u4", letters, strides=(1,))[is_start]
    vectors = 0
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        terms = (ngrams & 256**length - 1) * np.uint32(0x9E3779B1) >> 32 - _TERM_BITS
        vectors = vectors + compute_term_frequencies(
            rows, terms, len(texts), NUM_FEATURES
        )
    return l2_normalize_rows(vectors)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_vectors(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` texts per language and return their term vectors and ``rank`` within the sample."""
    counts = labelled_df.groupBy("language").count().collect()
    fractions = [
        (language, compute_oversampling_fraction(limit, count))
        for language, count in counts
    ]
    fractions_df = create_local_df(
        labelled_df.sparkSession, fractions, "language string, share double"
    )
    hashed_df = labelled_df.where(_has_letter(F.col("text"))).withColumn(
        "lot", hash_to_uniform("id", "text")
    )
    sampled_df = (
        hashed_df.join(F.broadcast(fractions_df), "language")
        .where("lot < share")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy("lot"))
    ranked_df = with_term_vectors(sampled_df, gram_vectors).select(
        "language", "terms", rank.alias("rank")
    )
    return materialize(ranked_df.where(F.col("rank") <= limit), "language-examples")


def _fit_pairwise_svms(
    examples: DataFrame,
    pairs: list[tuple[list[str], list[str]]],
    limit: int,
    cost: float,
) -> np.ndarray:
    """Fit an SVM for each pair of classes and return one row of weights per pair.

    The first class is the positive one. Each class's ``limit`` is split evenly among its languages.
    """
    assignments = [
        (pair_id, language, sign, max(limit // len(class_languages), 1))
        for pair_id, pair in enumerate(pairs)
        for class_languages, sign in zip(pair, (1.0, -1.0), strict=True)
        for language in class_languages
    ]
    assignments_df = create_local_df(
        examples.sparkSession,
        assignments,
        "pair int, language string, sign float, quota int",
    )

    def fit_pair(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("language", "ascending"), ("rank", "ascending")])
        weights = fit_svm(
            unpack_vectors(sample["terms"], NUM_FEATURES),
            sample["sign"].to_numpy(),
            cost,
        )
        return pa.table(
            {"pair": sample["pair"][:1], "weights": pack_vectors(weights[None])}
        )

    training_df = examples.join(F.broadcast(assignments_df), "language").where(
        "rank <= quota"
    )
    grouped_by_pair = training_df.repartitionById(max(len(pairs), 1), "pair").groupBy(
        "pair"
    )
    fitted = grouped_by_pair.applyInArrow(
        fit_pair, "pair int, weights binary"
    ).toArrow()
    return unpack_vectors(fitted.sort_by("pair")["weights"], NUM_FEATURES)


def _predict_languages(
    vectors: np.ndarray, has_letter: np.ndarray, model: LanguageModel
) -> dict:
    predictions = np.full(len(vectors), UNDETERMINED, object)
    scores = np.zeros(len(vectors))
    if model.families:
        family_ids, family_scores = _vote_one_vs_one(
            vectors, model.between, len(model.families)
        )
        for family_id, (languages, weights) in enumerate(
            zip(model.families, model.within, strict=True)
        ):
            in_family = has_letter & (family_ids == family_id)
            language_ids, language_scores = _vote_one_vs_one(
                vectors[in_family], weights, len(languages)
            )
            predictions[in_family], scores[in_family] = (
                np.array(languages, object)[language_ids],
                family_scores[in_family] * language_scores,
            )
    return {"lang_pred": predictions, "score": scores.round(6)}


def _vote_one_vs_one(
    vectors: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and its lowest pairwise probability against any other class.

    Under the squared hinge loss, a margin estimates ``2 * probability - 1``.
    """
    margins, (first, second) = np.ones(
        (len(vectors), num_classes, num_classes)
    ), np.triu_indices(num_classes, 1)
    margins[:, first, second] = np.clip(vectors @ weights.T, -1, 1)
    margins[:, second, first] = -margins[:, first, second]
    predictions = ((margins > 0).sum(axis=2) + margins.mean(axis=2) / 2).argmax(axis=1)
    return (
        predictions,
        (1 + margins[np.arange(len(vectors)), predictions].min(axis=1)) / 2,
    )
