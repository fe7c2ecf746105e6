import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import substrings
from chartlake.llm.fm_index import NO_POSITION, FMIndex, WaveletTree
from chartlake.llm.jobs import repeated_passages
from chartlake.llm.substrings import (
    remove_duplicate_substrings,
    find_duplicate_intervals,
)
from tests.llm.corpus import (
    assert_matches_sql,
    assert_other_columns_preserved,
    documents,
    generate_text,
)
from tests.support import get_final_plan

separated_texts = st.lists(
    st.lists(st.integers(1, 4), max_size=25), min_size=1, max_size=5
).map(lambda texts: [symbol for text in texts for symbol in (*text, 0)])


@given(separated_texts, separated_texts, st.integers(1, 9))
@settings(max_examples=200, deadline=None, database=None)
def test_matching_statistics_equal_naive_search(indexed_text, query_text, depth):
    lengths, first_positions = FMIndex(
        np.array(indexed_text), 5, depth
    ).matching_statistics(np.array(query_text))
    for start in range(len(query_text)):
        pattern = bytes(query_text[start : start + depth]).partition(b"\0")[0]
        longest = max(
            size
            for size in range(len(pattern) + 1)
            if pattern[:size] in bytes(indexed_text)
        )
        assert (lengths[start], first_positions[start]) == (
            longest,
            bytes(indexed_text).find(pattern) if longest == depth else NO_POSITION,
        )


def test_wavelet_tree_size_is_close_to_sequence_entropy():
    sequence = np.random.default_rng(0).zipf(1.5, 50_000).clip(max=4000)
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert 64 * len(WaveletTree(sequence, 4001).bits.words) / len(
        sequence
    ) < 1.5 - probabilities @ np.log2(probabilities)


def reference_kept_words(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    expected = reference_kept_words(rows, window)
    result = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.n_words,
            row.n_removed,
            re.findall(r"[^\x20\x09-\x0D]+", row.text or ""),
        ) == expected[row.doc_id]
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
    return result


@pytest.mark.parametrize("window, vocabulary", [(1, 300), (6, 3), (20, 50)])
def test_frequent_passages_and_periodic_text_match_brute_force_with_small_shards(
    spark, window, vocabulary
):
    rng = random.Random(window)
    passage = generate_text(0, 45, vocabulary).split()
    prefixes = {
        doc_id: generate_text(doc_id, rng.randrange(30), vocabulary)
        for doc_id in range(1, 70)
    }
    rows = [
        (
            doc_id,
            " ".join(
                [prefix, *passage[rng.randrange(9) :], generate_text(doc_id + 99, 8)]
            ),
        )
        for doc_id, prefix in prefixes.items()
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (80, "la " * 300), (81, "la di " * 200)],
        window,
        shard_passages=64,
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 20)
    long_text = generate_text(2, 80_000)
    rows = [
        (-4, None),
        (1, ""),
        (2, f"a\n{passage}"),
        (3, f"Kept line\n{passage}\nand this"),
        (4, passage.rpartition(" ")[0]),
    ]
    rows += [
        (5, passage.upper()),
        (6, long_text),
        (6, long_text),
        (7, f"x {long_text} y"),
        (None, passage),
    ]
    result = assert_matches_brute_force(spark, rows, 20)
    texts = {row.doc_id: row.text for row in result}
    assert (texts[-4], texts[3], texts[7], texts[None]) == (
        None,
        "Kept line\nand this",
        "x y",
        "",
    )
    assert_other_columns_preserved(result)


def test_identical_rows_are_deduplicated_before_shard_search(spark, monkeypatch):
    rows = [(1, generate_text(1, 60)), (3, f"x {generate_text(2, 40)}")]
    original_search = substrings._search
    max_copies = []

    def spy_search(passages, *args):
        max_copies.append(
            passages.groupBy("doc", "version", "start")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_search(passages, *args)

    monkeypatch.setattr(substrings, "_search", spy_search)
    intervals = find_duplicate_intervals(
        documents(spark, rows + 500 * [(2, generate_text(2, 40))])
    ).collect()
    assert max_copies == [1]
    assert {
        (row.row_key.doc, pos) for row in intervals for pos in range(row.start, row.end)
    } == {(3, pos) for pos in range(1, 41)}


def test_result_join_does_not_shuffle_bucketed_texts(spark):
    plan = get_final_plan(
        remove_duplicate_substrings(
            documents(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 30))])
        )
    )
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert (
        "Exchange" not in plan_above_scan and "Bucketed: true" in scan.splitlines()[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, generated):
    assert_matches_sql(spark, repeated_passages, generated)
