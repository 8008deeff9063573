"""Corpus pipeline tests that use injected rows to check which documents each stage removes."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import TOXIC_WORD, label_table, generate_training_rows
from tillsight.storage.scratch import materialize

TOXIC, COPIED, NEAR_COPY = 50, 51, 54
INJECTED_ROWS = [
    (TOXIC, f"{generate_text(50)} {TOXIC_WORD}"),
    (COPIED, generate_text(51)),
    (52, generate_text(51)),
    (53, generate_text(53)),
    (NEAR_COPY, f"{generate_text(53)} and more"),
]


def write_tables(spark, output_dir, rows, labels) -> str:
    with_conflicting_columns(create_corpus(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    label_table(spark, labels).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    training_rows = [
        (i, text, "en", "web" if i % 5 else "books")
        for i, text, _ in generate_training_rows()
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    labels = [row[::2] for row in generate_training_rows()]
    return write_tables(
        spark, output_dir, training_rows + INJECTED_ROWS + EDGE_CASE_ROWS, labels
    )


def test_each_stage_removes_expected_documents_from_previous_output(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    doc_ids = {row.doc_id for row in docs.collect()}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        assert remaining_ids <= doc_ids
        removed_by_stage[name], doc_ids = doc_ids - remaining_ids, remaining_ids
    assert removed_by_stage.pop("mixing") and doc_ids
    assert removed_by_stage == {
        "toxicity": {TOXIC}
        | {doc_id for doc_id, _, toxic in generate_training_rows() if toxic},
        "exact_dedup": {COPIED, 1, 6},
        "near_dedup": {NEAR_COPY},
        "packing": set(),
    }


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert "sequence_id" in pieces.columns and pieces.collect() == []
