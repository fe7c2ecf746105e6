"""Tests for the language, toxicity and quality classifiers. Insults and labels in the small corpora are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import jobs
from chartlake.llm.language import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    compute_gradients,
    identify_language,
)
from chartlake.llm.quality import fit_quality_model, score_quality
from chartlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from chartlake.llm.training import sample_labelled_documents
from tests.llm.corpus import assert_other_columns_preserved, documents, generate_text
from tests.support import get_generated_data_dir, read_table


def make_labels_df(spark, rows, label_type="int"):
    return spark.createDataFrame(rows, f"doc_id long, label {label_type}")


def collect_held_out_pairs(
    result_df, data_dir, table_name, label_col, prediction_col, fold
):
    labels_by_id = {
        row["doc_id"]: row[label_col] for row in read_table(data_dir, table_name)
    }
    rows = result_df.collect()
    assert len(rows) == len(read_table(data_dir, "documents")) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    return np.array(
        [
            (labels_by_id[row.doc_id], row[prediction_col])
            for row in rows
            if row.held_out and row.doc_id in labels_by_id
        ]
    ).T


def test_language_accuracy_on_held_out_documents(spark, generated):
    result_df = jobs.language_predictions(spark, generated)
    y_true, y_pred = collect_held_out_pairs(
        result_df, generated, "documents", "lang", "lang_pred", (3, 1)
    )
    assert (y_true == y_pred).mean() > 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_generated_data_dir("sf0.1")
    y_true, y_pred = collect_held_out_pairs(
        jobs.toxicity_scores(spark, data_dir),
        data_dir,
        "labels",
        "toxic",
        "predicted",
        (4, 2),
    )
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_quality_recall_and_false_positive_rate_on_held_out_documents(spark, generated):
    result_df = jobs.quality_scores(spark, generated)
    y_true, y_pred = collect_held_out_pairs(
        result_df, generated, "labels", "quality", "predicted", (5, 0)
    )
    assert y_pred[y_true == 1].mean() > 0.95 and y_pred[y_true == 0].mean() < 0.2


def test_held_out_labels_do_not_leak_into_training(spark, generated):
    docs_df, labels_df = (
        jobs.read_table(spark, generated, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    model = jobs.fit_toxicity_on_train_split(docs_df, labels_df)
    flipped_model = jobs.fit_toxicity_on_train_split(docs_df.repartition(5), flipped_df)
    assert (
        all(map(np.array_equal, model, flipped_model))
        and 0 < len(model.features) < 1000
    )


def test_sample_respects_size_limits_and_favours_minority_class(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, f"{doc_id:09d} ") for doc_id in range(2000)),
            (2000, "x" * 9000),
            (None, "no id"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 100 == 0)) for doc_id in range(2001)),
            (1, None),
            (None, 1),
            (9999, 1),
        ],
    )
    for max_rows, max_bytes, max_sample_size in ((100, 8000, 100), (5000, 600, 60)):
        sample = sample_labelled_documents(
            docs_df.union(docs_df), labels_df.union(labels_df), max_rows, max_bytes
        )
        assert (
            max_sample_size / 2
            < len(set(sample.texts))
            == len(sample.texts)
            <= max_sample_size
        )
        assert sample.labels == [int(int(text) % 100 == 0) for text in sample.texts]
        assert sample.rates[1] == 1 > 0.05 > sample.rates[0]


def test_language_model_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 3)) for width in FILTER_WIDTHS]
    model = LanguageModel(
        ["a", "b"],
        filters,
        rng.normal(size=(3 * len(FILTER_WIDTHS), 2)) / 9,
        np.zeros(2),
    )
    windows = rng.integers(256, size=(4, WINDOW_BYTES))
    targets = np.array([0, 1, 1, 0])

    def compute_loss():
        logits = model.logits(windows)
        return (
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(4), targets]
        ).mean()

    for params, gradient in zip(
        [*filters, model.weights, model.bias],
        compute_gradients(model, windows, targets),
    ):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        params.flat[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_language_identification_handles_edge_cases_and_uses_full_text(spark):
    train_df = documents(
        spark,
        [
            (1, "the cat and the hat " * 9),
            (2, "über öde käse " * 9),
            (3, None),
            (4, "12 !"),
        ],
    )
    model = fit_language_model(
        train_df,
        make_labels_df(spark, [(1, "en"), (2, "de"), (3, "xx"), (4, "xx")], "string"),
        steps=150,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² !"),
        (None, "THE HAT"),
        (5, "the cat " * 50 + "öde käse " * 30_000),
    ]
    result = identify_language(
        documents(spark, rows).withColumn("score", F.lit("old")), model
    ).collect()
    assert {row.doc_id: row.lang_pred for row in result} == {
        1: "und",
        2: "und",
        3: "und",
        None: "en",
        5: "de",
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)
    assert_other_columns_preserved(result)


def test_toxicity_learns_word_pairs_and_uses_full_text(spark):
    phrases = [
        "you are quite awful",
        "you are fine",
        "weather is awful",
        "quite nice are you",
        "awful quite",
    ]
    train_df = documents(
        spark,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 20)} {phrases[doc_id % 5]} {generate_text(-doc_id - 999, 9)}",
            )
            for doc_id in range(200)
        ],
    )
    model = fit_toxicity_model(
        train_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
        ),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "filler " * 100_000 + "You are quite AWFUL!"),
        (None, "weather is awful"),
        (2, ""),
    ]
    non_toxic_rows = drop_toxic(documents(spark, rows), model).collect()
    assert sorted(str(row.doc_id) for row in non_toxic_rows) == ["1", "2", "2", "None"]
    assert_other_columns_preserved(non_toxic_rows)


def test_toxicity_generalises_to_unseen_inflections(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "bdgklmnr"]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} grümbl{suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    non_toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} grün{suffixes[doc_id % 40]}")
        for doc_id in range(40, 240)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(240)]
    )
    model = fit_toxicity_model(documents(spark, toxic_rows + non_toxic_rows), labels_df)
    rows = [
        (1, "such a Grümblissimo"),
        (2, "such a grünissimo"),
        (3, "grü"),
        (4, "ungrümbl"),
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    ) == [2, 3, 4]


def test_quality_score_matches_exact_knn_vote(spark):
    def make_text(seed):
        return (
            generate_text(seed, 60, 200).upper().replace(" ", "!! ")
            if seed % 3 == 0
            else generate_text(seed, 60, 200)
        )

    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 3 != 0 and doc_id % 10 != 1)) for doc_id in range(60)],
    )
    model = fit_quality_model(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(60)]),
        labels_df,
        dimensions=8,
    )
    edge_case_rows = [(1, None), (None, ""), (2, generate_text(2, 90_000, 200))]
    result = score_quality(
        documents(
            spark,
            [
                *edge_case_rows,
                *((doc_id, make_text(doc_id)) for doc_id in range(100, 130)),
            ],
        ),
        model,
    ).collect()
    for row in result:
        similarities = (model.embed([(row.text or "").encode()]) @ model.vectors.T)[0]
        neighbour_indices = np.argsort(-similarities)[: model.neighbours]
        expected_score = (
            np.average(
                model.labels[neighbour_indices], weights=similarities[neighbour_indices]
            )
            if row.text
            else model.labels.mean()
        )
        assert row.score == pytest.approx(expected_score, abs=1e-4)
    assert_other_columns_preserved(result)


def test_models_trained_without_labels_return_default_scores(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some text")])
    labels_df = make_labels_df(spark, [])
    for fit, predict, expected_score in (
        (fit_language_model, identify_language, 0.0),
        (fit_toxicity_model, score_toxicity, 0.0),
        (fit_quality_model, score_quality, 0.5),
    ):
        model = fit(empty_df, labels_df)
        assert (
            predict(docs_df, model).first().score == expected_score
            and predict(empty_df, model).collect() == []
        )
    assert (
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, [(1, 0)]))
        )
        .first()
        .score
        < 0.3
    )
