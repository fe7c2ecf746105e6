"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, PII redaction and sequence packing.

Each stage takes `(spark, docs, data_dir)`. All but the last preserve their input columns.
Every stage treats null text as empty, processes text of any length without truncation, accepts an
empty table, and allows extra columns with any name. The caller's session is not modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.decontamination import drop_contaminated
from chartlake.llm.jobs import read_table, fit_toxicity_on_train_split
from chartlake.llm.packing import pack_documents
from chartlake.llm.personal_data import redact_personal_data
from chartlake.llm.sessions import bind_to_corpus_session
from chartlake.llm.simhash import drop_near_duplicates
from chartlake.llm.tokenizer import Vocabulary
from chartlake.llm.toxicity import drop_toxic
from chartlake.sources.scratch import materialize_stages


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `data_dir`.

    Classification depends only on the text, so duplicate rows get the same result and null ids have no effect.
    """
    docs = bind_to_corpus_session(docs)
    return drop_toxic(
        docs, fit_toxicity_on_train_split(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, duplicate rows are kept once, and texts without words form a single group.
    """
    return drop_near_duplicates(
        bind_to_corpus_session(docs), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the `benchmark` table in `data_dir`.

    Duplicate rows get the same result, and texts without words are kept.
    """
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return drop_contaminated(
        bind_to_corpus_session(docs), benchmark_df, window=13, min_percent=5
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, and recompute `n_chars` if the column exists.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted_df = redact_personal_data(bind_to_corpus_session(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences.

    Duplicate rows are each packed, empty text yields only the EOS token, and long text is split into chunks.
    """
    return pack_documents(bind_to_corpus_session(docs), Vocabulary.load())


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is materialized in the shared directory and deleted once the next output is
    written, so the directory never holds more than two copies of the corpus.
    """
    stages = [partial(stage, spark, data_dir=data_dir) for _, stage in STAGES]
    return materialize_stages(read_table(spark, data_dir, "documents"), stages)
