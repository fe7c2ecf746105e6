import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from chartlake.llm.bk_trees import BKForest, hamming_distance
from chartlake.llm.jobs import simhash_groups
from chartlake.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import assert_other_columns_preserved, documents, generate_text
from tests.support import (
    get_final_plan,
    get_generated_data_dir,
    read_table,
    collect_sorted_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_clustered_fingerprints(count):
    """Generate fingerprints by random walks that flip a few bits per step, yielding chains, clusters and singletons."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))})
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def find_pairs_within_radius(fingerprints, radius):
    distances = hamming_distance(fingerprints[:, None], fingerprints[None, :])
    return {
        (int(fingerprints[a]), int(fingerprints[b]))
        for a, b in np.argwhere((distances > 0) & (distances <= radius))
    }


@pytest.mark.parametrize("radius", [0, 1, 3, 9])
def test_bk_forest_finds_exact_neighbours_within_bucket(radius):
    fingerprints = generate_clustered_fingerprints(700)
    forest = BKForest.build(fingerprints, fingerprints & 1)
    pairs = [
        pair
        for batch in forest.within(radius, fingerprints, fingerprints & 1)
        for pair in zip(*(x.tolist() for x in batch))
    ]
    assert sorted(pairs) == sorted(
        (a, b)
        for a, b in find_pairs_within_radius(fingerprints, radius)
        if a & 1 == b & 1
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11, 10**15])
def test_near_duplicates_match_under_some_block_mask_at_any_corpus_size(count):
    masks = build_block_masks(count, 3)
    assert 4 <= len(masks) <= 64
    assert all(
        any(a & mask == b & mask for mask in masks)
        for a, b in find_pairs_within_radius(generate_clustered_fingerprints(400), 3)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_splitting_skewed_buckets_preserves_components_with_or_without_broadcast(
    spark, max_broadcast_bytes
):
    fingerprints = generate_clustered_fingerprints(500)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, 3, shard_size=16, max_broadcast_bytes=max_broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_final_plan(edges_df)) == (
        max_broadcast_bytes > 0
    )
    edges = collect_sorted_rows(edges_df)
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(
        fingerprints.tolist(), find_pairs_within_radius(fingerprints, 3)
    )


def test_job_matches_brute_force(spark):
    data_dir = get_generated_data_dir("sf0.001")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table(data_dir, "documents")
    }
    component_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(collect_sorted_rows(simhash_groups(spark, data_dir))) == sorted(
        expected
    )
    assert len(set(component_ids.values())) < len(component_ids)


def test_edge_cases_are_grouped_and_deduplicated_to_one_row_per_group(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Éa B"),
        (9, "Éa\tb"),
        (10, "éa b"),
        (11, long_text),
        (11, long_text),
    ]
    rows += [(3, f"{long_text} more"), (None, "Éa b"), (None, "alone here")]
    docs = documents(spark, rows)
    groups = find_near_duplicate_groups(docs).collect()
    assert Counter(row.fingerprint % 2**64 for row in groups) == Counter(
        reference_fingerprint(text) for _, text in rows
    )
    expected = [
        (5, 5),
        (6, 5),
        (7, 5),
        (8, 8),
        (9, 8),
        (10, 10),
        (11, 3),
        (11, 3),
        (3, 3),
        (None, 8),
        (None, None),
    ]
    assert Counter((row.doc_id, row.component_id) for row in groups) == Counter(
        expected
    )

    deduplicated_rows = drop_near_duplicates(docs.union(docs)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [3, 5, 8, 10, None]
    )
    assert_other_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
