import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm.jobs import nearest_embeddings
from chartlake.llm.search import (
    BlockIndex,
    build_index,
    quantize,
    search_index,
    top_k_search,
)
from tests.llm.corpus import assert_matches_sql
from tests.support import collect_sorted_rows


def reference_top_k(query_id, query, corpus, k):
    scored = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in corpus
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (16, 24))[
        rng.integers(16, size=4000)
    ] + rng.integers(-5, 5, (4000, 24))
    index = BlockIndex.build(np.arange(4000), vectors)
    corpus = list(enumerate(vectors.tolist()))
    ids, scores, n_scored = index.search(np.arange(20), vectors[:20], 5)
    assert n_scored < 20 * len(index.ids) / 3
    for query_id in range(20):
        assert list(zip(ids[query_id], scores[query_id])) == [
            row[2:] for row in reference_top_k(*corpus[query_id], corpus, 5)
        ]


def test_tie_breaking_is_consistent_across_shards_and_batches(spark):
    corpus = list(
        enumerate(np.random.default_rng(1).integers(-1, 2, (400, 3)).tolist(), -50)
    )
    corpus_df = spark.createDataFrame(corpus, "vec_id long, vector array<long>")
    result_df = top_k_search(
        corpus_df.where("vec_id % 20 = 0"),
        corpus_df,
        k=7,
        shard_cells=3000,
        max_broadcast_bytes=600,
    )
    expected = [
        row
        for vec_id, vector in corpus
        if vec_id % 20 == 0
        for row in reference_top_k(vec_id, vector, corpus, 7)
    ]
    assert sorted(collect_sorted_rows(result_df)) == sorted(expected)


def test_search_prunes_blocks_below_score_threshold():
    vectors = np.random.default_rng(2).integers(0, 50, (640, 8))
    index = BlockIndex.build(np.arange(640), vectors)
    query = np.ones((1, 8), int)
    best_score = int((vectors @ query[0]).max())
    assert index.search(np.array([-1]), query, 3, 8 * 50)[2] == 0
    assert index.search(np.array([-1]), query, 1, best_score)[1].tolist() == [
        [best_score]
    ]


def test_persisted_index_contains_each_vector_once_and_serves_new_queries(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    corpus, queries = (
        list(enumerate(rng.integers(-99, 99, (n, 6)).tolist(), n)) for n in (700, 9)
    )
    index_df = build_index(
        spark.createDataFrame(corpus, "vec_id long, vector array<int>"),
        shard_cells=3200,
    )
    index_df.write.option("maxRecordsPerFile", 2).parquet(str(tmp_path / "index"))
    loaded_index_df = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(
        vec_id for row in loaded_index_df.collect() for vec_id in set(row.ids)
    ) == [vec_id for vec_id, _ in corpus]
    result_df = search_index(
        spark.createDataFrame(queries, "vec_id long, vector array<long>"),
        loaded_index_df,
        k=4,
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        row for query in queries for row in reference_top_k(*query, corpus, 4)
    ]


def make_quantized_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.withColumns(
        {
            "vector": quantize(F.col("embedding")),
            "place": F.lit("x"),
            "score": F.lit("x"),
        }
    )


def test_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        *invalid_rows,
        (None, [9.0, 9.0]),
        (6, []),
        (7, [0.5]),
        (7, [0.5]),
        (8, [-4e6, 1.0, 3.0]),
    ]
    vectors_df = make_quantized_df(spark, rows)
    expected = [
        (0, 1, 7, 256 * 128),
        (0, 2, 6, 0),
        (0, 3, 8, -256 * 256 * 4_000_000 - 256),
    ]
    assert (
        sorted(
            collect_sorted_rows(
                top_k_search(vectors_df.where("vec_id <= 5"), vectors_df)
            )
        )
        == expected
    )
    assert (
        top_k_search(vectors_df, vectors_df.limit(0)).collect()
        == top_k_search(vectors_df.limit(0), vectors_df).collect()
        == []
    )


def test_large_magnitude_vectors_raise_only_when_a_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [0.5, 0.0]),
        (50, [0.0, 1e7]),
        (3, [-1e30, -1e30]),
    ]
    rows += [
        (4, [0.0, 0.0, 1e30, -1e30, 3.0]),
        (100, [0.0, 0.0, 1e20, 1e20, 1.0]),
        (5, [0.0, 9_999_999.0, 0.0, -1.0]),
    ]
    vectors_df = make_quantized_df(spark, rows)
    corpus = [
        (vec_id, [int(np.float32(x) * 256.0) for x in vector])
        for vec_id, vector in rows
    ]
    expected = [
        row
        for vec_id, vector in corpus
        if vec_id % 50 == 0
        for row in reference_top_k(vec_id, vector, corpus, 5)
    ]
    assert (
        sorted(
            collect_sorted_rows(
                top_k_search(vectors_df.where("vec_id % 50 = 0"), vectors_df)
            )
        )
        == expected
    )
    with pytest.raises(Exception, match="query 0 and vector 3 fits no long"):
        top_k_search(vectors_df.where("vec_id = 0"), vectors_df, k=7).collect()


def test_job_matches_reference_sql(spark, generated):
    assert_matches_sql(spark, nearest_embeddings, generated)
