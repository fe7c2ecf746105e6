import logging
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlake.llm import collocations as mining
from chartlake.llm.collocations import count_frequent_phrases, find_top_collocations
from chartlake.llm.jobs import collocations
from tests.llm.corpus import assert_matches_sql, generate_text
from tests.support import collect_sorted_rows

COUNTS_SCHEMA = "lang string, phrase string, words int, count long"
LANGS = ("en", "de", None, "und")
ROWS = [
    *(
        (
            LANGS[doc_id % 4],
            f"{generate_text(doc_id, 40, 12)}. New\tYORK  City, {generate_text(doc_id, 9)}",
        )
        for doc_id in range(80)
    ),
    *[("en", "É É é\x0bé É É x")] * 7,
    ("en", "spam " * 30 + "! only in this one document;" * 6),
    ("fr", generate_text(1, 250_000, 40)),
    *(("none", text) for text in (None, "", " .\n")),
    ("few", "a"),
]


def make_corpus_df(spark, rows):
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    return df.withColumns(
        {name: F.lit("other") for name in ("phrase", "count", "words", "key", "bucket")}
    )


def reference_counts(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(6):
                starts = range(len(words) - max(size, 1) + 1)
                counts.update(
                    (lang or "und", " ".join(words[start : start + size]), size)
                    for start in starts
                )
    return sorted(
        (*key, count)
        for key, count in counts.items()
        if count >= min_count or key[2] == 0
    )


def reference_ranking(counts, top, percent):
    for lang in {row[0] for row in counts}:
        freqs, scored = {
            phrase: count for row_lang, phrase, _, count in counts if row_lang == lang
        }, []
        long_phrases = [phrase for phrase in freqs if phrase.count(" ") > 1]
        for phrase, freq in freqs.items():
            words = phrase.split(" ")
            superphrase_counts = (
                freqs[other]
                for other in long_phrases
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if len(words) > 1 and not any(
                100 * count >= percent * freq for count in superphrase_counts
            ):
                splits = [
                    (k, freqs[" ".join(words[:k])], freqs[" ".join(words[k:])])
                    for k in range(1, len(words))
                ]
                score, _, left, right = min(
                    (1000 * freq * freqs[""] // (split[1] * split[2]), *split)
                    for split in splits
                )
                scored.append(
                    (
                        -score,
                        -freq,
                        phrase.encode(),
                        (phrase, freq, left, right, freqs[""], score),
                    )
                )
        yield from (
            (lang, rank, *row[3]) for rank, row in enumerate(sorted(scored)[:top], 1)
        )


EXPECTED_COUNTS = reference_counts(ROWS, 5)


@pytest.mark.parametrize(
    "options, expansions",
    [
        ({"sample_share": 1}, 0),
        ({"sample_share": 0, "expansion": 1}, 4),
        ({"sample_share": 0, "expansion": 4, "max_filter_bytes": 8}, 1),
        ({"sample_share": 0.3}, None),
    ],
)
def test_counts_are_exact_regardless_of_sampling(spark, caplog, options, expansions):
    with caplog.at_level(logging.INFO, mining.__name__):
        assert (
            sorted(
                collect_sorted_rows(
                    count_frequent_phrases(
                        make_corpus_df(spark, ROWS), min_count=5, **options
                    )
                )
            )
            == EXPECTED_COUNTS
        )
    assert expansions in (None, caplog.text.count("expanding"))


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    original_hash = mining.hashed
    monkeypatch.setattr(
        mining,
        "hashed",
        lambda *args, **kwargs: original_hash(*args, **kwargs) >> 61 << 61,
    )
    rows = ROWS[:88]
    assert sorted(
        collect_sorted_rows(
            count_frequent_phrases(make_corpus_df(spark, rows), 5, sample_share=0.1)
        )
    ) == reference_counts(rows, 5)


@pytest.mark.parametrize("top, percent", [(2000, 100), (7, 40)])
def test_ranking_matches_brute_force(spark, monkeypatch, top, percent):
    monkeypatch.setattr(mining, "_ROWS_PER_RANKING", 100)
    counts = [row for row in EXPECTED_COUNTS if row[0] != "fr"]
    ranked_df = find_top_collocations(
        spark.createDataFrame(counts, COUNTS_SCHEMA), top, percent
    )
    assert sorted(collect_sorted_rows(ranked_df)) == sorted(
        reference_ranking(counts, top, percent)
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    total_words = 3 * 10**15
    phrase_count = 10**13 - 1
    left_count = 10**13
    right_count = 3 * 10**15 - 1
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    ranked_df = find_top_collocations(spark.createDataFrame(counts, COUNTS_SCHEMA))
    assert collect_sorted_rows(ranked_df) == [
        ("en", 1, "x y", phrase_count, left_count, right_count, total_words, 999)
    ]


def test_empty_input_returns_no_phrases_and_zero_min_count_raises(spark):
    assert (
        find_top_collocations(
            count_frequent_phrases(make_corpus_df(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        count_frequent_phrases(make_corpus_df(spark, []), min_count=0)


def test_job_matches_reference_sql(spark, generated):
    assert_matches_sql(spark, collocations, generated)
