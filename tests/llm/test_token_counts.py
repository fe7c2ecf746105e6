import json
import os
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartlake.llm import merging
from chartlake.llm.jobs import token_counts
from chartlake.llm.merging import Merges, count_bpe_merges
from chartlake.llm.sentence_pieces import SentencePieceCounter
from chartlake.llm.token_counts import (
    DEFAULT_TOKENIZER_FILE,
    TokenCounter,
    count_tokens,
)
from tests.llm.corpus import assert_other_columns_preserved, documents, generate_text
from tests.support import read_table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SYMBOL_STRATEGY = st.text("ab", min_size=1, max_size=2)
LATIN_TEXT_STRATEGY = st.text(st.characters(max_codepoint=0x24F), max_size=3)
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\x00",
    "é",
    "e\u0301",
    "J\u030c",
    "\u0338",
    "İ",
    "ΟΔΟΣ",
    "12",
    "½",
    "the",
    "aaa",
    "...",
    "😀",
    "\u1112\u1161",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "\u2581",
    " " * 7,
    " " * 17,
    "\U00020000",
]


@cache
def counters(name):
    if name == SENTENCEPIECE_MODEL:
        processor = SentencePieceProcessor(model_file=str(TOKENIZER_DIR / name))
        return SentencePieceCounter(
            (TOKENIZER_DIR / name).read_bytes
        ).count, lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    counter = TokenCounter((TOKENIZER_DIR / name).read_text)
    return counter.count, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


def reference_merge_count(symbols, ranks):
    n_merges = 0
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2], n_merges = [
            symbols[pos] + symbols[pos + 1]
        ], n_merges + 1
    return n_merges


@given(
    st.text("ab", max_size=30),
    st.lists(st.tuples(SYMBOL_STRATEGY, SYMBOL_STRATEGY), unique=True),
)
@settings(max_examples=500, deadline=None, database=None)
def test_heap_merge_count_matches_naive_implementation(word, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    vocab = {
        symbol: symbol_id
        for symbol_id, symbol in enumerate(
            {"a", "b", *chain(*pairs), *map("".join, pairs)}
        )
    }
    merges = Merges.of(pairs, vocab)
    assert count_bpe_merges(
        [vocab[char] for char in word], merges
    ) == reference_merge_count(list(word), ranks)


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.tuples(SYMBOL_STRATEGY, SYMBOL_STRATEGY), st.integers(0, 2)),
)
@settings(max_examples=500, deadline=None, database=None)
def test_rank_ties_merge_leftmost_pair_first(word, ranks):
    vocab = {
        symbol: symbol_id
        for symbol_id, symbol in enumerate(
            {"a", "b", *chain(*ranks), *map("".join, ranks)}
        )
    }
    merges = Merges.ranked(((rank, pair) for pair, rank in ranks.items()), vocab)
    assert count_bpe_merges(
        [vocab[char] for char in word], merges
    ) == reference_merge_count(list(word), ranks)


@pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json", SENTENCEPIECE_MODEL]
)
@given(
    text=st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3) | LATIN_TEXT_STRATEGY,
        max_size=12,
    ).map("".join)
)
@settings(max_examples=1000, deadline=None, database=None)
def test_counts_match_reference_tokenizer(name, text):
    count, reference_count = counters(name)
    assert count(text.encode()) == reference_count(text)


def test_full_cache_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(merging, "_REMEMBERED_PIECES", 5)
    count, reference_count = counters(DEFAULT_TOKENIZER_FILE)
    assert count(generate_text(1, 500, 20).encode()) == reference_count(
        generate_text(1, 500, 20)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, SENTENCEPIECE_MODEL])
def test_counts_edge_case_rows_and_long_words_without_truncation(spark, name):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, "É<|endoftext|>"),
        (4, "É<|endoftext|>"),
        (5, "another" * 40_000),
    ]
    result = count_tokens(
        documents(spark, [*rows, (6, generate_text(6, 250_000))]),
        str(TOKENIZER_DIR / name),
    ).collect()
    _, reference_count = counters(name)
    assert len(result) == 7
    assert all(
        (row.n_bytes, row.n_tokens)
        == (len((row.text or "").encode()), reference_count(row.text))
        for row in result
    )
    assert_other_columns_preserved(result)
    assert count_tokens(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "part, option", [("model", "dropout"), ("pre_tokenizer", "add_prefix_space")]
)
def test_rejects_unsupported_tokenizer_options(spark, tmp_path, part, option):
    config = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_text())
    config[part][option] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="be counted"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_rejects_non_bpe_model(spark, tmp_path):
    # Appending this trainer spec field to a serialized model overrides its model type to unigram.
    unigram_override = b"\x12\x02\x18\x01"
    (tmp_path / "unigram.model").write_bytes(
        (TOKENIZER_DIR / SENTENCEPIECE_MODEL).read_bytes() + unigram_override
    )
    with pytest.raises(ValueError, match="BPE models"):
        count_tokens(documents(spark, []), str(tmp_path / "unigram.model"))


def test_full_table_counts_match_sentencepiece(spark, generated):
    _, reference_count = counters(SENTENCEPIECE_MODEL)
    result = count_tokens(
        spark.read.parquet(f"{generated}/documents.parquet"),
        str(TOKENIZER_DIR / SENTENCEPIECE_MODEL),
    ).collect()
    assert result and all(row.n_tokens == reference_count(row.text) for row in result)


def test_applies_configured_normalizer():
    config = json.loads((TOKENIZER_DIR / DEFAULT_TOKENIZER_FILE).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    text = "Café ½ ĳ…"
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert TokenCounter(lambda: json.dumps(config)).count(text.encode()) == len(
        tokenizer.encode(text)
    )


def test_job_matches_reference_tokenizer(spark, generated):
    _, reference_count = counters(DEFAULT_TOKENIZER_FILE)
    docs = read_table(generated, "documents")
    counts = {
        row["doc_id"]: (len(row["text"].encode()), reference_count(row["text"]))
        for row in docs
    }
    expected = {
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    }
    assert set(
        map(tuple, token_counts(spark, generated).collect())
    ) == expected and any(row[3] for row in expected)
