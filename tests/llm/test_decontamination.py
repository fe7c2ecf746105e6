import re

import pytest

from chartlake.llm import decontamination
from chartlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from chartlake.llm.jobs import benchmark_overlap
from tests.llm.corpus import (
    assert_matches_sql,
    assert_no_python_udfs,
    assert_other_columns_preserved,
    documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 16)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_hits(text, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), 13)
        ngrams = (
            {tuple(item[start : start + size]) for start in range(len(item) - size + 1)}
            if item
            else set()
        )
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 300])
def test_edge_cases_and_short_items_match_brute_force(spark, max_broadcast_bytes):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM.upper()),
        (2, "Solo!"),
        (3, "a_b É"),
        (None, "no id"),
        (5, None),
        (6, "?!"),
    ]
    items += [(20 + size, generate_text(size, size, 2)) for size in (3, 5, 7, 12, 13)]
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM.replace(" ", ",\n")),
        (3, "other text"),
        (4, " ".join(BENCHMARK_ITEM.split()[:12])),
    ]
    rows += [
        (5, "A B É a b é"),
        (None, "no id solo"),
        (6, "solo" + " x" * 19),
        (7, "solo" + " x" * 20),
        (8, "a b"),
    ]
    rows += [
        (9, generate_text(9, 20_000, 2)),
        (9, generate_text(9, 20_000, 2)),
        (11, f"{generate_text(5, 50_000)} {BENCHMARK_ITEM}"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    result = result_df.collect()
    assert len(result) == len(rows)
    for row in result:
        hit_positions = [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == reference_hits(row.text, items) and row.n_hit == len(hit_positions)
    assert_other_columns_preserved(result)
    assert_no_python_udfs(result_df)


def test_removes_contaminated_documents_or_spans(spark):
    long_text = generate_text(2, 400)
    docs = documents(
        spark,
        [
            (1, f"-- Intro: {BENCHMARK_ITEM}. Ünd so;\n{BENCHMARK_ITEM}"),
            (2, f"{long_text} {BENCHMARK_ITEM} end"),
            (None, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    filtered_rows = drop_contaminated(docs, benchmark_df).collect()
    assert {row.doc_id for row in filtered_rows} == {2, None}
    cleaned_rows = remove_contaminated_spans(docs, benchmark_df).collect()
    assert {row.doc_id: row.text for row in cleaned_rows} == {
        1: "-- Intro: Ünd so;\n",
        2: f"{long_text} end",
        None: None,
    }
    assert_other_columns_preserved(filtered_rows + cleaned_rows)


def test_handles_many_disjoint_hits_in_one_document(spark):
    result_df = find_contamination(
        documents(spark, [(1, "hit miss " * 300_000)]),
        make_benchmark_df(spark, [(1, "hit")]),
    )
    assert result_df.selectExpr("n_hit", "size(hit_spans)").first() == (
        300_000,
        300_000,
    )


def test_items_with_shared_prefix_are_each_listed_once(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(item_id, f"{generate_text(3, 40)} q{item_id}") for item_id in range(3000)],
    )
    docs = documents(
        spark, [(doc_id, f"{generate_text(3, 40)} q{doc_id}") for doc_id in range(200)]
    )
    assert set(
        find_contamination(docs, benchmark_df)
        .selectExpr("n_hit", "size(item_ids)")
        .collect()
    ) == {(41, 3000)}


def test_scans_documents_once_for_a_million_ngrams(spark, monkeypatch):
    original_scan = decontamination._scan
    scan_calls = []
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(args) or original_scan(*args),
    )
    benchmark_df = spark.range(1_000_000).selectExpr(
        "id AS item_id", "concat('item ', id) AS text"
    )
    filtered_df = drop_contaminated(
        documents(spark, [(1, "see item 999999"), (2, "see item 1000000")]),
        benchmark_df,
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2] and len(scan_calls) == 1


def test_handles_empty_inputs(spark):
    assert (
        not find_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, generated):
    assert_matches_sql(spark, benchmark_overlap, generated)
