"""Shared helpers for document operators: building row keys and joining results back to the input rows.

A documents table has an integer `doc_id` and a string `text`. Both are nullable, and duplicate rows are
allowed. Other columns may have any name; an operator overwrites those that match its output columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.sessions import bind_to_corpus_session
from chartlake.operators.columns import unique_column_name
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize

ROW_KEY = "row_key"

_NULL_ID_SENTINEL = 2**63 - 1
_COPIES_PER_CHUNK = 4096


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a non-null key that sorts rows in corpus order.

    Rows sort by `doc_id`, nulls last, then by a 64-bit hash of the text. Duplicate rows have the same key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("version"))


def extract_doc_id(key: Column) -> Column:
    """Return the original `doc_id` from a `row_key`."""
    return F.nullif(key["doc"], F.lit(_NULL_ID_SENTINEL))


def with_facts(docs: DataFrame, facts: DataFrame, output_col: str) -> DataFrame:
    """Left join `facts` on `ROW_KEY` as the struct column `output_col`, which is null for unmatched documents."""
    key_col = unique_column_name(f"{output_col}_key", docs)
    packed = facts.select(
        F.col(ROW_KEY).alias(key_col),
        F.struct(*facts.drop(ROW_KEY).columns).alias(output_col),
    )
    return lookup_join(docs.withColumn(key_col, row_key()), packed, key_col).drop(
        key_col
    )


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Evaluate a struct once per row and add the given fields as top-level columns."""
    struct_col = unique_column_name("_fields", df)
    return (
        df.withColumn(struct_col, struct)
        .withColumns({name: F.col(struct_col)[name] for name in field_names})
        .drop(struct_col)
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Expand each row into `count` rows with a zero-based `copy` index, spreading large counts across tasks.

    Unlike indices assigned in read order, these are deterministic across task retries.
    """
    chunks = df.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    chunk_end = F.least(F.col("copy") + _COPIES_PER_CHUNK, F.col("count")) - 1
    return repartitioned.withColumn(
        "copy", F.explode(F.sequence("copy", chunk_end))
    ).drop("count")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame and release its shuffle files as soon as the table is written."""
    return materialize(bind_to_corpus_session(df))
