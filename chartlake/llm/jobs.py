"""Predefined jobs that each apply one operator to a directory of corpus tables and report row-level results.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations` as Parquet.
Long outputs are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.chat import format_conversations, extract_loss_text, parse_turns
from chartlake.llm.collocations import count_frequent_phrases, find_top_collocations
from chartlake.llm.decontamination import find_contamination
from chartlake.llm.divergence import count_terms, compute_source_divergence
from chartlake.llm.documents import text_or_empty
from chartlake.llm.language import fit_language_model, identify_language
from chartlake.llm.packing import pack_documents
from chartlake.llm.personal_data import find_personal_data
from chartlake.llm.quality import fit_quality_model, score_quality
from chartlake.llm.search import quantize, top_k_search
from chartlake.llm.sessions import get_corpus_session
from chartlake.llm.simhash import find_near_duplicate_groups
from chartlake.llm.substrings import remove_duplicate_substrings
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.tokenizer import Vocabulary
from chartlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

QUALITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 50
CONTEXT_TOKENS = 2048

# Holdout fold per classifier, as (divisor, remainder): a document is held out if crc32(doc_id) % divisor == remainder.
LANGUAGE_FOLD = (3, 1)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)

# PII kinds that are detected by pattern alone, without a context keyword.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using a session configured for running Python UDFs over text."""
    return get_corpus_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query for a job's expected result from `<name>.sql` in this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, and report each document's word counts and remaining text digest."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a digest of the base spans.

    Base spans have a kind in `BASE_PII_KINDS` and are not flagged as `crowded` by a neighbouring match.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: span["kind"].isin(*kinds) & ~span["crowded"]
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs, _get_training_labels(docs, "lang", LANGUAGE_FOLD))
    return identify_language(docs, model).select(
        "doc_id", _is_held_out(LANGUAGE_FOLD), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap and matched items, flagging contamination at 5% of its words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())


def fit_toxicity_on_train_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the `toxic` labels, excluding the held-out quarter."""
    return fit_toxicity_model(
        docs, _get_training_labels(labels, "toxic", TOXICITY_FOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _apply_threshold(
        score_toxicity(docs, fit_toxicity_on_train_split(docs, labels)),
        TOXICITY_FOLD,
        THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by nearest-neighbour vote, holding out a fifth of the documents from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, _get_training_labels(labels, "quality", QUALITY_FOLD)
    )
    return _apply_threshold(score_quality(docs, model), QUALITY_FOLD, QUALITY_THRESHOLD)


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning digests of each conversation's turns and loss text.

    Digests of separate parts cannot be combined, so unlike the formatting step, this report has to
    reassemble conversations that were split.
    """
    parsed_df = format_conversations(turns).withColumn(
        "turns", parse_turns(F.col("formatted"), F.col("open_role"))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("said"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    split_conversations = parts_df.where("part > 0").groupBy("conv_id")
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "loss")))
    reassembled_df = split_conversations.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("said", "loss")
        ),
    )
    return reassembled_df.union(parts_df.where("part = 0").drop("part")).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_search(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=5
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words, among phrases with at least 100 occurrences."""
    phrase_counts = count_frequent_phrases(
        read_table(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    return find_top_collocations(phrase_counts, top=2000, subsumed_percent=100)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 2,048-token context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, each source's term divergence from every other source and its 10 most distinctive terms."""
    term_counts = count_terms(read_table(spark, data_dir, "documents"), min_docs=10)
    return compute_source_divergence(term_counts, smoothing=2, top_terms=10)


def _is_held_out(fold: tuple[int, int]) -> Column:
    divisor, remainder = fold
    return (
        (F.crc32(F.col("doc_id").cast("string")) % divisor)
        .eqNullSafe(remainder)
        .alias("held_out")
    )


def _get_training_labels(
    labelled_df: DataFrame, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return labelled_df.where(~_is_held_out(fold)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _apply_threshold(
    scored_df: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", _is_held_out(fold), "score", predicted.alias("predicted")
    )
