"""End-to-end tests for the corpus pipeline on seeded test cases. The toxic text and email address are synthetic."""

import pytest

import corpus_pipeline
from chartlake.sources.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.llm.test_packing import decode_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30)} nitwit {generate_text(-doc_id - 999, 30)}"
    for doc_id in range(100, 140)
}
LONG = generate_text(200, 30_000)
ITEM = generate_text(201, 20)
SEEDED_DOCS = {
    200: LONG,
    201: f"{LONG} more",
    202: CLEAN[5],
    203: f"Quote: {ITEM}",
    204: "Write to jo@x.example",
    205: None,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in (CLEAN | TOXIC_DOCS | SEEDED_DOCS).items()
    ]
    tables = {
        "documents": spark.createDataFrame(
            [*rows, rows[7], (None, "No id at all", "en", "s", None)], SCHEMA
        ),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(130)],
            "doc_id long, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns({name: docs["source"] for name in CONFLICTING_COLUMNS})
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (set(TOXIC_DOCS), {201, 202}, {203}, set())
    ):
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in output_df.collect()
        } == dropped_ids
        docs = output_df
    assert docs.where("doc_id = 204").select("text", "n_chars").first() == (
        "Write to [EMAIL]",
        16,
    )


def test_run_packs_exactly_the_retained_documents(spark, data_dir):
    expected = CLEAN | {
        200: LONG,
        204: "Write to [EMAIL]",
        205: "",
        None: "No id at all",
    }
    assert decode_documents(corpus_pipeline.run(spark, data_dir).collect()) == expected


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).collect() == []
