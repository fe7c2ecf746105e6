import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm.jobs import packed_sequences
from chartlake.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    default_costs,
    pack_documents,
)
from chartlake.llm.tokenizer import Vocabulary
from tests.llm.corpus import documents, generate_text
from tests.support import read_table, collect_sorted_rows

VOCABULARY = Vocabulary.load()


def unpack_pieces(sequences):
    for row in sequences:
        assert len(row.tokens) == row.n_tokens == sum(row.piece_lengths) <= row.length
        start = 0
        for doc_id, piece_index, length in zip(
            row.doc_ids, row.pieces, row.piece_lengths, strict=True
        ):
            yield doc_id, piece_index, row.tokens[start : start + length]
            start += length


def unpack_token_ids(sequences):
    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in sorted(
        unpack_pieces(sequences), key=lambda entry: entry[1]
    ):
        tokens_by_doc[doc_id] += piece
    assert all(
        ids.index(VOCABULARY.end_of_text) == len(ids) - 1
        for ids in tokens_by_doc.values()
    )
    return {doc_id: ids[:-1] for doc_id, ids in tokens_by_doc.items()}


def decode_documents(sequences):
    encoding = VOCABULARY.encoding()
    return {
        doc_id: encoding.decode(ids)
        for doc_id, ids in unpack_token_ids(sequences).items()
    }


@given(st.lists(st.integers(1, 32), max_size=60))
@settings(deadline=None, database=None)
def test_best_fit_picks_tightest_bin_and_cheapest_final_length(sizes):
    sizes, costs = sorted(sizes, reverse=True), {8: 10, 16: 17, 32: 40}
    assignments, lengths = pack_best_fit(sizes, costs)
    free_space = []
    for i, size in enumerate(sizes):
        if not any(space >= size for space in free_space):
            free_space.append(
                min(
                    (n for n in costs if n >= size),
                    key=lambda n: costs[n] / min(n, sum(sizes[i:])),
                )
            )
        assert free_space[assignments[i]] == min(
            space for space in free_space if space >= size
        )
        free_space[assignments[i]] -= size
    loads = [
        sum(
            size
            for size, assigned_bin in zip(sizes, assignments)
            if assigned_bin == bin_id
        )
        for bin_id in range(len(free_space))
    ]
    assert lengths == [min(n for n in costs if n >= load) for load in loads]


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([9, 9, 9, 8, 8], {10: 10, 16: 12}) == (
        [0, 1, 2, 3, 3],
        [10, 10, 10, 16],
    )


def test_edge_cases_round_trip_regardless_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id <|endoftext|> 😀"),
        (4, generate_text(4, 30_000)),
        (5, "é" * 30_001 + " " * 25_000),
    ]
    docs = documents(
        spark,
        [*rows, *((doc_id, generate_text(doc_id, 7)) for doc_id in range(10, 60))],
    )
    packed_df = pack_documents(
        docs, VOCABULARY, default_costs([16, 64, 256]), shard_bytes=20_000
    )
    assert decode_documents(packed_df.collect()) == {
        row.doc_id: row.text or "" for row in docs.collect()
    }
    repacked_df = pack_documents(
        docs.coalesce(1), VOCABULARY, default_costs([16, 64, 256]), shard_bytes=20_000
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(repacked_df)


def test_token_ids_for_long_runs_match_reference_tokenizer(spark):
    texts = [generate_text(seed, 3000).replace(" ", ",") for seed in range(10)] + [
        "ab" * 60_000,
        "é" * 30_001,
    ]
    texts += [
        "a" + "\n" * 1_100_001 + " b" + "\n\u2003" * 60_000 + "\x1c",
        "\n" * 1_100_001,
    ]
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    token_ids = unpack_token_ids(
        pack_documents(documents(spark, enumerate(texts)), VOCABULARY).collect()
    )
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if token_ids[doc_id] != reference_tokenizer.encode(text).ids
    ] == []


def test_packs_every_duplicate_row_and_handles_empty_inputs(spark):
    sequences = pack_documents(
        documents(spark, [(1, "same")] * 3), VOCABULARY
    ).collect()
    assert Counter(doc_id for doc_id, _, _ in unpack_pieces(sequences)) == {
        1: 3
    } and sequences[0].length == min(SEQUENCE_LENGTHS)
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), VOCABULARY, {})


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    docs = documents(
        spark, [*[(None, None)] * 9000, *[(7, "twice")] * 2, (7, "once"), (8, "once")]
    )
    packed_df = pack_documents(docs, VOCABULARY, shard_bytes=200_000)
    sequences = packed_df.collect()
    docs_per_shard = Counter()
    for row in sequences:
        docs_per_shard[row.sequence_id >> 32] += len(row.doc_ids)
    assert Counter(doc_id for doc_id, _, _ in unpack_pieces(sequences)) == {
        None: 9000,
        7: 3,
        8: 1,
    }
    assert len(docs_per_shard) == 12 and max(docs_per_shard.values()) < 900
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(docs.coalesce(1), VOCABULARY, shard_bytes=200_000)
    )


def test_job_packs_all_documents_densely_and_splits_only_oversized_ones(
    spark, generated
):
    sequences = packed_sequences(spark, generated).collect()
    assert decode_documents(sequences) == {
        row["doc_id"]: row["text"] for row in read_table(generated, "documents")
    }
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        len(piece) == max(SEQUENCE_LENGTHS) or piece[-1] == VOCABULARY.end_of_text
        for _, _, piece in unpack_pieces(sequences)
    )
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.length for row in sequences
    )
