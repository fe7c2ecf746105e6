"""Test the vectorised classifiers against reference implementations, including ties, duplicates and held-out labels."""

import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.llm import jobs
from chartlake.llm.language import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    LanguageModel,
    identify_language,
)
from chartlake.llm.quality import QualityModel, score_quality, compute_term_vectors
from chartlake.llm.toxicity import ToxicityModel, fit_ftrl_proximal, hashed_features
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows


def make_random_model(rng, languages):
    filters = [rng.normal(size=(width, 256, 2)) for width in FILTER_WIDTHS]
    weights = rng.normal(size=(2 * len(FILTER_WIDTHS), len(languages))) / 5
    bias = rng.normal(size=len(languages))
    return LanguageModel(languages, filters, weights, bias)


def reference_predict_language(model, text):
    encoded, logits = text.lower().encode(), 0
    for start in range(0, len(encoded), WINDOW_BYTES):
        chunk = encoded[start : start + WINDOW_BYTES]
        window, pooled = chunk.ljust(WINDOW_BYTES, b"\0"), []
        for filter_bank in model.filters:
            offsets = range(WINDOW_BYTES - len(filter_bank) + 1)
            activations = [
                sum(
                    byte_weights[byte]
                    for byte_weights, byte in zip(filter_bank, window[offset:])
                )
                for offset in offsets
            ]
            pooled += [max(0, *channel) for channel in zip(*activations)]
        logits = logits + (pooled @ model.weights + model.bias) * len(chunk) / len(
            encoded
        )
    best_index = max(range(len(logits)), key=logits.__getitem__)
    return model.languages[best_index], math.exp(logits[best_index]) / sum(
        map(math.exp, logits)
    )


def test_batched_language_predictions_match_reference():
    model = make_random_model(np.random.default_rng(0), ["de", "en", "fr"])
    texts = [
        "a",
        "Ü" * 32,
        "x" * 64,
        "x" * 65,
        *(generate_text(seed, 150 * seed) for seed in range(1, 5)),
    ]
    for text, prediction in zip(
        texts, model.predict([text.encode() for text in texts]).to_pylist(), strict=True
    ):
        language, score = reference_predict_language(model, text)
        assert prediction == {"lang_pred": language, "score": pytest.approx(score)}


def test_ties_resolve_to_first_language_for_all_duplicate_rows(spark):
    model = make_random_model(np.random.default_rng(1), ["de", "en", "fr"])
    tied_model = model._replace(
        weights=np.zeros_like(model.weights), bias=np.array([-50.0, 1.0, 1.0])
    )
    predictions_df = identify_language(
        documents(spark, [(1, "same text")] * 4), tied_model
    )
    assert (
        collect_sorted_rows(predictions_df.select("doc_id", "lang_pred", "score"))
        == [(1, "en", 0.5)] * 4
    )


def plain_features(text):
    words = re.findall(r"\w+", text.lower())
    skip_grams = {(gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])}
    return (
        set(words)
        | skip_grams
        | {
            ("stem", word[:size])
            for word in words
            for size in range(4, 9)
            if size <= len(word)
        }
    )


def test_hashed_feature_overlap_matches_unhashed_feature_overlap():
    texts = [
        "",
        "a b c d",
        "A, b x d!",
        "d c b a",
        "grümbling grümbles a a a",
        "Grümblingly b",
        generate_text(1, 40, 9),
    ]
    hashes = [set(hashed_features(text.encode()).tolist()) for text in texts]
    features = list(map(plain_features, texts))
    assert [[len(a & b) for b in hashes] for a in hashes] == [
        [len(a & b) for b in features] for a in features
    ]


def test_toxicity_score_counts_each_weighted_feature_once():
    features = np.unique(hashed_features(b"bad word"))
    model = ToxicityModel(features, np.full(len(features), 0.5), -1.0)
    expected = [1 / (1 + math.exp(1 - 0.5 * n_matches)) for n_matches in (4, 2, 0)]
    assert model.predict(
        [b"bad word bad word", b"word up", b""]
    ).to_pylist() == pytest.approx(expected)


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng, (bias, alpha, l1, l2) = np.random.default_rng(2), (0.3, 0.7, 0.8, 0.1)
    rows = [rng.choice(12, size=rng.integers(1, 6), replace=False) for _ in range(60)]
    targets = np.array([int(0 in row or 1 in row) for row in rows])
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i]))
            / ((1 + math.sqrt(n[i])) / alpha + l2)
        )

    shuffle_rng = np.random.default_rng(0)
    for row_index in (
        index for _ in range(3) for index in shuffle_rng.permutation(len(rows))
    ):
        weights = {i: compute_weight(i) for i in rows[row_index]}
        gradient = (
            1 / (1 + math.exp(-bias - sum(weights.values()))) - targets[row_index]
        )
        for i, weight in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha * weight
            )
            n[i] += gradient**2
    expected = list(map(compute_weight, range(12)))
    assert fit_ftrl_proximal(
        rows, targets, 12, bias, alpha, l1, l2, 3
    ).tolist() == pytest.approx(expected)


def test_quality_knn_vote_is_weighted_and_includes_ties_for_kth_neighbour(spark):
    train_texts = ["red fox", "red hen", "red hen", "red hen", "12 34"]
    term_vectors = compute_term_vectors([text.encode() for text in train_texts])
    unit_vectors = term_vectors / np.linalg.norm(term_vectors, axis=1, keepdims=True)
    labels = np.array([1.0, 0, 1, 0, 0])
    weights = np.array([1.0, 4, 1, 4, 9])
    model = QualityModel(
        np.eye(term_vectors.shape[1], dtype=np.float32),
        unit_vectors,
        labels,
        weights,
        neighbours=2,
    )

    # "red fox" is half word features and half word-shape features, so its cosine similarity to "red hen" is 0.75.
    scored_df = score_quality(
        documents(spark, [(1, "red fox")] * 2 + [(2, None)]), model
    ).orderBy("doc_id")
    vote = (1 + 0.75 * 1) / (1 + 0.75 * 9)
    prior = 2 / 19
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [vote, vote, prior], abs=1e-6
    )


@pytest.mark.parametrize(
    "job, fold",
    [
        (jobs.language_predictions, jobs.LANGUAGE_FOLD),
        (jobs.quality_scores, jobs.QUALITY_FOLD),
    ],
)
def test_held_out_labels_do_not_affect_results(spark, tmp_path, job, fold):
    def run_job(data_dir, flip_held_out):
        doc_ids = list(range(60))
        labels = [
            doc_id % 2
            ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
            for doc_id in doc_ids
        ]
        texts = [
            (
                generate_text(doc_id, 30).replace("w", "ß!")
                if doc_id % 2
                else generate_text(doc_id, 30)
            )
            for doc_id in doc_ids
        ]
        data_dir.mkdir()
        docs = {
            "doc_id": doc_ids,
            "text": texts,
            "lang": [("en", "de")[label] for label in labels],
        }
        pq.write_table(pa.table(docs), data_dir / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": doc_ids, "quality": labels}),
            data_dir / "labels.parquet",
        )
        return collect_sorted_rows(job(spark, str(data_dir)))

    assert run_job(tmp_path / "true", False) == run_job(tmp_path / "flipped", True)
