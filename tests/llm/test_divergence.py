import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.llm import divergence
from chartlake.llm.divergence import count_terms, compute_source_divergence
from chartlake.llm.jobs import source_audit
from chartlake.llm.perfect_hash import NOT_FOUND, PerfectHash, hash_keys
from tests.llm.corpus import assert_matches_sql, generate_text
from tests.support import collect_sorted_rows

DIGITS_TO_LETTERS = str.maketrans("0123456789", "aBcDéÉgHi😀")
ROWS = [
    *(
        (
            "en",
            f"s{n % 7}" if n % 3 else "hot",
            generate_text(n, 30, 25 + n % 7).translate(DIGITS_TO_LETTERS),
        )
        for n in range(90)
    ),
    ("en", "long", generate_text(1, 300_000, 60).translate(DIGITS_TO_LETTERS)),
    *(("en", "silent", text) for text in (None, "", "12 _ 3")),
    *[(None, None, "Same-same TIE_knot"), ("", "é", "same other")] * 3,
    *(("rare", source, f"only{source}") for source in "abc"),
    *[("alone", "x", "one source")] * 3,
]


def make_corpus_df(spark, rows):
    df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("other") for name in ("term", "shard", "slot", "count", "docs")}
    )


def reference_audit(rows, min_docs, factor=1):
    for lang in {row[0] or "" for row in rows}:
        term_counts, doc_freqs = defaultdict(Counter), Counter()
        for _, source, text in (row for row in rows if (row[0] or "") == lang):
            terms = re.findall(
                r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
            term_counts[source or ""].update(terms)
            doc_freqs.update(set(terms))
        vocabulary = [
            term for term, doc_freq in doc_freqs.items() if doc_freq >= min_docs
        ]
        shares = {
            source: reference_shares(counts, vocabulary, factor)
            for source, counts in term_counts.items()
        }
        overall = reference_shares(
            sum(term_counts.values(), Counter()), vocabulary, factor
        )
        for source, p in shares.items():
            pairs = {
                other: sum(chi_square_term(p[t], q[t]) for t in vocabulary)
                for other, q in shares.items()
                if other != source
            }
            terms = {
                t: chi_square_term(p[t], overall[t])
                for t in vocabulary
                if term_counts[source][t] and p[t] > overall[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )


def reference_shares(counts, vocabulary, factor):
    total = sum(factor * counts[term] + 2 for term in vocabulary)
    return {
        term: 1 + 10**9 * (factor * counts[term] + 2) // total for term in vocabulary
    }


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


@given(
    st.sets(st.binary(max_size=3), min_size=1, max_size=200),
    st.lists(st.binary(max_size=3), min_size=1),
)
@settings(deadline=None, database=None)
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys, lookup_keys):
    table = PerfectHash.build(pa.array(sorted(keys)))
    assert sorted(table.keys.to_pylist()) == sorted(keys)
    assert table.keys == PerfectHash.build(pa.array(sorted(keys, reverse=True))).keys
    slot_by_key = {key: slot for slot, key in enumerate(table.keys.to_pylist())}
    probes = pa.array([*keys, *lookup_keys])
    assert table.slots(probes, hash_keys(probes)).tolist() == [
        slot_by_key.get(key, NOT_FOUND) for key in probes.to_pylist()
    ]


def test_perfect_hash_handles_full_shard_and_rejects_duplicate_keys():
    keys = pa.array([b"%d" % number for number in range(divergence.TERMS_PER_SHARD)])
    assert sorted(PerfectHash.build(keys).slots(keys, hash_keys(keys))) == list(
        range(len(keys))
    )
    with pytest.raises(ValueError):
        PerfectHash.build(pa.array([b"twice", b"twice"]))


def test_edge_cases_match_brute_force(spark):
    audit_df = compute_source_divergence(
        count_terms(make_corpus_df(spark, ROWS), min_docs=3)
    )
    assert sorted(collect_sorted_rows(audit_df)) == sorted(reference_audit(ROWS, 3))


def test_small_shard_broadcast_counter_and_tile_sizes_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "_SLOTS_AT_ONCE", 20)
    term_counts = count_terms(
        make_corpus_df(spark, ROWS), min_docs=3, shard_terms=4, max_broadcast_bytes=300
    )
    assert (
        term_counts.shards.count() > 8
        and len({path.rpartition("/")[0] for path in term_counts.counts.inputFiles()})
        > 1
    )
    assert sorted(
        collect_sorted_rows(compute_source_divergence(term_counts, tile_sources=2))
    ) == sorted(reference_audit(ROWS, 3))


def test_shares_stay_exact_when_scaled_counts_exceed_64_bits(spark):
    term_counts = count_terms(make_corpus_df(spark, ROWS), min_docs=3)
    large_counts = term_counts._replace(
        counts=term_counts.counts.withColumn("count", F.col("count") * 10**12)
    )
    assert sorted(
        collect_sorted_rows(compute_source_divergence(large_counts))
    ) == sorted(reference_audit(ROWS, 3, 10**12))


def test_empty_input_returns_no_groups(spark):
    assert (
        compute_source_divergence(count_terms(make_corpus_df(spark, []))).collect()
        == []
    )


def test_job_matches_reference_sql(spark, generated):
    assert_matches_sql(spark, source_audit, generated)
