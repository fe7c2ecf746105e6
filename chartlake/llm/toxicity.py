"""Toxicity scoring by logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013). Per-coordinate learning rates let
rare toxic terms be learned as fast as common words, and L1 regularization keeps the broadcast model
sparse. Word stems are also used as features, so the model generalizes to inflections unseen in training.
"""

import re
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartlake.llm.batches import decode_utf8, make_predict_udf
from chartlake.llm.training import sample_labelled_documents

THRESHOLD = 0.3
HASH_BITS = 22

# Distances of the word pairs used as features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

# Stems are word prefixes of these lengths, which avoids language-specific stemming rules.
STEM_LENGTHS = range(4, 9)

_WORD_PATTERN = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_WEIGHTS = np.cumprod(np.full(STEM_LENGTHS[-1], _HASH_MULTIPLIER))


class ToxicityModel(NamedTuple):
    """A sparse logistic regression model: the hashed features with non-zero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, texts: list[bytes]) -> pa.Array:
        has_weight = np.zeros(1 << HASH_BITS, bool)
        has_weight[self.features] = True
        active_features = (
            np.unique(hashes[has_weight[hashes]])
            for hashes in map(hashed_features, texts)
        )
        margins = [
            self.weights[np.searchsorted(self.features, hashes)].sum()
            for hashes in active_features
        ]
        return pa.array(_sigmoid(np.array(margins) + self.intercept))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    min_evidence: float = 11.0,
    alpha: float = 0.7,
    l1: float = 1.5,
    l2: float = 0.01,
    epochs: int = 10,
) -> ToxicityModel:
    """Fit a model on a labelled sample bounded by `max_rows` and `max_bytes`. `labels` has `doc_id` and a 0/1 `label`.

    Features far outnumber training examples, so a feature is selected only if its G-statistic against
    the label is at least `min_evidence`. An offset corrects for the per-class sampling rates, so scores
    are calibrated to the corpus. If either class is missing, every text gets the same score: the
    smoothed fraction of toxic labels, or zero if there are no labels at all.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    targets = np.array(sample.labels, np.int64)
    if len(sample.rates) < 2:
        prior_log_odds = (
            log((targets.sum() + 0.1) / (len(targets) - targets.sum() + 0.1))
            if len(targets)
            else -np.inf
        )
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), prior_log_odds)

    rows = [np.unique(hashed_features(text)) for text in sample.texts]
    is_selected = _select_features(rows, targets, min_evidence)
    features = np.flatnonzero(is_selected).astype(np.int32)
    rows = [
        np.append(np.searchsorted(features, row[is_selected[row]]), len(features))
        for row in rows
    ]
    offset = log(sample.rates[1] / sample.rates[0])
    weights = fit_ftrl_proximal(
        rows, targets, len(features) + 1, offset, alpha, l1, l2, epochs
    )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the document is toxic, based only on its full text.

    Null and empty texts get the intercept-only score. Duplicate rows get the same score, and empty input returns no rows.
    """
    return docs.withColumn(
        "score", make_predict_udf(docs.sparkSession, model, "double")(F.col("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`, leaving their columns unchanged."""
    return docs.where(
        make_predict_udf(docs.sparkSession, model, "double")(F.col("text")) < threshold
    )


def hashed_features(text: bytes) -> np.ndarray:
    """Hash a text's lowercased words, word pairs and stems. Features are binary, so callers deduplicate the result."""
    words = _WORD_PATTERN.findall(decode_utf8(text).lower())
    unigrams = np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
    pairs = [
        ((unigrams[:-gap] * _HASH_MULTIPLIER + gap) ^ unigrams[gap:]) * _HASH_MULTIPLIER
        for gap in PAIR_DISTANCES
    ]
    return (
        np.concatenate([unigrams, *pairs, _hash_stems(set(words))]) >> (64 - HASH_BITS)
    ).astype(np.int32)


def fit_ftrl_proximal(
    rows: list[np.ndarray],
    targets: np.ndarray,
    n_features: int,
    offset: float,
    alpha: float,
    l1: float,
    l2: float,
    epochs: int,
) -> np.ndarray:
    """Fit logistic regression weights on rows of distinct binary feature indices. `offset` is added to every training margin."""
    z = np.zeros(n_features)
    grad_sq_sum = np.zeros(n_features)

    def compute_weights(idx: np.ndarray | slice) -> np.ndarray:
        return (z[idx].clip(-l1, l1) - z[idx]) / (
            (1 + np.sqrt(grad_sq_sum[idx])) / alpha + l2
        )

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            idx = rows[i]
            weights = compute_weights(idx)
            old_sq_sum = grad_sq_sum[idx]
            gradient = _sigmoid(weights.sum() + offset) - targets[i]
            grad_sq_sum[idx] = new_sq_sum = old_sq_sum + gradient * gradient
            z[idx] += (
                gradient - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / alpha * weights
            )
    return compute_weights(slice(None))


def _hash_stems(words: set[str]) -> np.ndarray:
    """Return a polynomial hash of each stem, skipping stem lengths that exceed the word's length."""
    code_points = (
        np.array(list(words), f"U{len(_LETTER_WEIGHTS)}")
        .view(np.uint32)
        .reshape(-1, len(_LETTER_WEIGHTS))
    )
    min_stem_idx = STEM_LENGTHS[0] - 1
    stem_hashes = np.cumsum(code_points * _LETTER_WEIGHTS, axis=1)[:, min_stem_idx:][
        code_points[:, min_stem_idx:] > 0
    ]
    return (stem_hashes ^ stem_hashes >> 32) * _HASH_MULTIPLIER


def _select_features(
    rows: list[np.ndarray], targets: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return a mask of the features that are significantly associated with the label according to a G-test."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for row, target in zip(rows, targets):
        counts[target, row] += 1
    class_priors = np.bincount(targets) / len(targets)
    is_selected = np.zeros(1 << HASH_BITS, bool)
    for candidates in np.array_split(np.flatnonzero(counts[0] + counts[1] > 2), 64):
        observed = counts[:, candidates]
        expected = np.outer(class_priors, observed.sum(axis=0))
        is_selected[candidates] = (
            2 * (observed * np.log(observed.clip(min=1) / expected)).sum(axis=0)
            >= min_evidence
        )
    return is_selected


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
