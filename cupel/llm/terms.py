"""Term frequency vectors for text classification models."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import with_batch_columns


def compute_term_frequencies(
    rows: np.ndarray, term_ids: np.ndarray, num_rows: int, num_terms: int
) -> np.ndarray:
    """Return the square roots of each row's relative term frequencies. Rows have unit L2 norm, or are zero if empty."""
    counts = np.bincount(
        rows * num_terms + term_ids, minlength=num_rows * num_terms
    ).reshape(num_rows, num_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row of ``vectors`` to unit L2 norm. All-zero rows are unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def with_term_vectors(
    df: DataFrame, vectorize: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add a ``terms`` column containing the packed term vector of each row's ``text``."""

    def vectorize_batch(texts: pa.Array) -> dict:
        return {"terms": pack_vectors(vectorize(texts))}

    return with_batch_columns(
        df, vectorize_batch, "terms binary", F.make_valid_utf8("text")
    )


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value of float16 elements."""
    return pa.array([row.tobytes() for row in vectors.astype(np.float16)], pa.binary())


def unpack_vectors(packed: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Deserialize the output of ``pack_vectors`` into a float32 matrix."""
    vectors = np.empty((len(packed), num_features), np.float32)
    for row, value in zip(vectors, packed, strict=True):
        row[:] = np.frombuffer(value.as_buffer(), np.float16)
    return vectors
