"""Test data builders and assertions shared by the corpus operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.jobs import load_expected_sql
from tests.support import assert_same_rows

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "_key",
    "_key_hash",
    "_hits",
    "_hits_key",
    "_repeats",
    "_fields",
    "words",
    "shard",
    "label",
    "start",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows and add the `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit("kept") for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def assert_matches_sql(spark: SparkSession, job, data_dir: str) -> None:
    connection = duckdb.connect(config={"memory_limit": "2GB"})
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result_df = job(spark, data_dir)
    expected = connection.sql(load_expected_sql(job.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
