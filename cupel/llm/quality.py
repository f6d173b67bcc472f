"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import with_batch_columns, numbered, pack_text_bytes
from cupel.llm.columns import text_or_empty
from cupel.llm.sampling import bounded_sample
from cupel.llm.terms import (
    compute_term_frequencies,
    l2_normalize_rows,
    unpack_vectors,
    with_term_vectors,
)
from cupel.llm.words import TokenizedTexts, compute_rolling_hashes, salt_hashes

NUM_WORD_FEATURES = 512
NGRAM_LENGTHS = (1, 3)

# Character classes for shape features. Non-ASCII bytes count as lowercase; the rest, such as symbols, are class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
)
_CHAR_CLASS_BY_BYTE = bytes(
    (
        1
        if byte >= 0x80
        else next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
    )
    for byte in range(256)
)
_NUM_SHAPE_FEATURES = (len(_CHAR_CLASSES) + 1) ** 3
_NUM_REPETITION_FEATURES = 8
NUM_FEATURES = (
    NUM_WORD_FEATURES
    + _NUM_SHAPE_FEATURES
    + len(NGRAM_LENGTHS) * _NUM_REPETITION_FEATURES
)

# Unit vectors are quantized to this scale so that their dot products are exact in float32, in any summation order.
_QUANTIZATION_SCALE = 2048

# A neighbour's weight decays by a factor of e per TEMPERATURE of cosine similarity below the nearest neighbour's.
TEMPERATURE = 0.02


class QualityModel(NamedTuple):
    """The ``projection`` from term vectors to the latent space, and the projected ``examples`` with their labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    dimensions: int = 48,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` labelled documents, sampled by a hash of id and label.

    The space is spanned by the top singular vectors of the sample's term matrix. ``max_examples`` times
    ``dimensions`` bounds the broadcast size. Labels other than 0 and 1, and labels with no matching document,
    are ignored. A document with both labels yields one example per label, and duplicate rows count once.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sampled_labels_df = bounded_sample(
        labels_df.where("label IN (0, 1)").join(texts, "id", "left_semi"), max_examples
    )
    labelled_df = texts.join(F.broadcast(sampled_labels_df), "id").distinct()
    vectors_df = with_term_vectors(labelled_df, term_vectors)
    sample = (
        vectors_df.select("id", "label", "terms")
        .orderBy("id", "label", "terms")
        .limit(max_examples)
        .toArrow()
    )

    term_matrix = unpack_vectors(sample["terms"], NUM_FEATURES)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (term_matrix.T @ term_matrix).astype(np.float64)
    )
    projection = eigenvectors[:, -dimensions:] * (
        eigenvalues[-dimensions:] > 1e-6 * eigenvalues[-1]
    )
    return QualityModel(
        projection,
        _project_to_latent_space(term_matrix, projection),
        sample["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 15,
    temperature: float = TEMPERATURE,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the similarity-weighted fraction of each document's nearest neighbours that have label 1.

    Each full text is compared with every example, one batch of texts at a time. Examples tied with the
    farthest of the ``neighbours`` are included. ``predicted`` is 1 when ``score`` is at least ``threshold``.

    Neighbours are weighted by ``exp(cosine / temperature)``. Raw cosine similarities vary too little to
    serve as weights: many distant examples would outweigh the few close ones for a rare type of text.

    The score is 0 for texts with no similar example, null texts, texts without words, and all texts if
    the model has no examples. All rows are preserved, and existing output columns are overwritten.
    """
    if neighbours < 1 or temperature <= 0:
        raise ValueError(
            "the number of neighbours and the temperature must be positive"
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        scores = compute_knn_scores(
            texts, QualityModel(*broadcast_model.value), neighbours, temperature
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_batch_columns(
        documents,
        score_batch,
        "score double, predicted int",
        text_or_empty(text_column),
    )


def compute_knn_scores(
    texts: pa.Array,
    model: QualityModel,
    neighbours: int,
    temperature: float = TEMPERATURE,
) -> np.ndarray:
    """Compute the weighted k-NN scores for one batch of texts."""
    if not len(model.labels):
        return np.zeros(len(texts))
    similarities = (
        _project_to_latent_space(term_vectors(texts), model.projection)
        @ model.examples.T
    )
    kth = max(len(model.labels) - neighbours, 0)
    min_similarity = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1)
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(model.labels)
    )
    similarity_gaps = similarities.max(axis=1)[rows] - similarities[
        rows, neighbour_indices
    ].astype(np.float64)
    weights = np.exp(-similarity_gaps / (temperature * _QUANTIZATION_SCALE**2))
    positive_weights = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(texts)
    )
    return positive_weights / np.maximum(np.bincount(rows, weights, len(texts)), 1)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Build a vector of word, shape and repetition features for each text.

    The features are hashed words, character-class trigrams, and log-bucketed counts of word n-grams within the text.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes, num_texts = words.hashes(), len(texts)
    features = [
        compute_term_frequencies(
            words.rows(),
            (hashes % NUM_WORD_FEATURES).view(np.int64),
            num_texts,
            NUM_WORD_FEATURES,
        ),
        _extract_shape_features(texts),
    ]
    for length in NGRAM_LENGTHS:
        rows, starts = words.windows(length)
        ngram_ids, _ = numbered(
            salt_hashes(compute_rolling_hashes(hashes, starts, length), rows)
        )
        count_buckets = np.minimum(
            np.log2(np.bincount(ngram_ids)).astype(np.int64),
            _NUM_REPETITION_FEATURES - 1,
        )
        features.append(
            compute_term_frequencies(
                rows, count_buckets[ngram_ids], num_texts, _NUM_REPETITION_FEATURES
            )
        )
    return np.hstack(features) * (words.counts > 0)[:, None]


def _extract_shape_features(texts: pa.Array) -> np.ndarray:
    data, offsets = pack_text_bytes(pc.binary_join_element_wise("  ", texts, " ", ""))
    classes = np.frombuffer(
        (data + b"  ").translate(_CHAR_CLASS_BY_BYTE), np.uint8
    ).astype(np.int16)
    base = len(_CHAR_CLASSES) + 1
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return compute_term_frequencies(
        rows,
        (classes[:-2] * base + classes[1:-1]) * base + classes[2:],
        len(texts),
        _NUM_SHAPE_FEATURES,
    )


def _project_to_latent_space(
    term_matrix: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    return np.rint(
        l2_normalize_rows(term_matrix @ projection) * _QUANTIZATION_SCALE
    ).astype(np.float32)
