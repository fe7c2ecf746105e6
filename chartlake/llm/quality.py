"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

The features are hashed words, hashed word shapes (case, digits and punctuation) and repeated trigrams.
A truncated SVD of the labelled texts' term vectors defines the space. Their embeddings are broadcast,
and each block of documents is compared with all of them by exact cosine similarity.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartlake.llm.batches import make_predict_udf
from chartlake.llm.training import sample_labelled_documents

_WORD_TERMS, _SHAPE_TERMS = 512, 511
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 1
_BLOCK_ROWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Word shapes keep punctuation and map lower-case and non-ASCII bytes to `a`, upper-case to `A` and digits to `0`.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


class QualityModel(NamedTuple):
    """A k-NN model: the projection from terms to the latent space, and unit vectors with their labels and weights.

    Each weight is the inverse sampling rate, i.e. the number of documents that the vector represents.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def embed(self, texts: list[bytes]) -> np.ndarray:
        return _l2_normalize(compute_term_vectors(texts) @ self.projection)

    def predict(self, texts: list[bytes]) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return pa.array(
            np.concatenate(
                [self._vote(self.embed(block) @ self.vectors.T) for block in blocks]
            )
        )

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted vote of the nearest neighbours, including all ties with the k-th."""
        kth_idx = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx]
        row_idx, neighbour_idx = np.nonzero(
            (similarities >= kth_similarity[:, None]) & (similarities > 0)
        )
        votes = similarities[row_idx, neighbour_idx] * self.weights[neighbour_idx]
        total, positive = (
            np.bincount(row_idx, w, len(similarities))
            for w in (votes, votes * self.labels[neighbour_idx])
        )
        prior = np.full(
            len(similarities), np.average(self.labels, weights=self.weights)
        )
        return np.divide(positive, total, out=prior, where=total > 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 64,
    neighbours: int = 5,
) -> QualityModel:
    """Fit the model on a sample from `sample_labelled_documents`, limited by `max_rows` and `max_bytes`.

    `labels` must have `doc_id` and a 0/1 `label` column. The model stores at most `max_rows` *
    `dimensions` embedding values, which bounds the broadcast size.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    term_vectors = compute_term_vectors(sample.texts)
    idf = np.log(
        2 + len(term_vectors) / (1 + np.count_nonzero(term_vectors, axis=0))
    ).astype(np.float32)
    tfidf = _l2_normalize(term_vectors * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    top_components = eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
    projection = (idf[:, None] * top_components).astype(np.float32)
    weights = np.array([1 / sample.rates[label] for label in sample.labels])
    return QualityModel(
        projection,
        _l2_normalize(term_vectors @ projection),
        np.array(sample.labels, float),
        weights,
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column: the similarity-weighted fraction of positive labels among a text's nearest neighbours.

    A text with no similar neighbours, such as a null or empty one, gets the overall positive rate. A
    model fitted without labels scores every text 0.5. All ties with the k-th neighbour are included.
    Duplicate rows get the same score, texts are never truncated, and empty input returns no rows.
    """
    return docs.withColumn(
        "score", make_predict_udf(docs.sparkSession, model, "double")(F.col("text"))
    )


def compute_term_vectors(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of each text's term frequencies. The last term counts repeated word trigrams."""
    vectors = np.zeros((len(texts), _N_TERMS), np.float32)
    for vector, text in zip(vectors, texts):
        word_hashes = _hash_words(text.lower())
        shape_hashes = _hash_words(text.translate(_WORD_SHAPE_TABLE))
        trigrams = np.sort(
            (word_hashes[:-2] * _HASH_MULTIPLIER + word_hashes[1:-1]) * _HASH_MULTIPLIER
            + word_hashes[2:]
        )
        term_ids = np.concatenate(
            [word_hashes % _WORD_TERMS, shape_hashes % _SHAPE_TERMS + _WORD_TERMS]
        ).astype(np.intp)
        vector += np.bincount(term_ids, minlength=_N_TERMS)
        vector[-1] = np.count_nonzero(trigrams[1:] == trigrams[:-1])
        vector /= max(len(word_hashes), 1)
    return np.sqrt(vectors)


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)
