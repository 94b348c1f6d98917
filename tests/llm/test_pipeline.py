"""Tests for the corpus pipeline, using synthetic documents with injected defects."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    insulting,
    packed,
    prose,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.session import create_small_dataframe
from tillhouse.sources.inputs import input_path

CLEAN_DOCS = {n: prose(n, 200) for n in range(60)} | {
    60: prose(60, 100_000),
    None: prose(61),
}

# The exact documents each stage must remove. Document 7 appears twice in the input.
BAD_DOCS_BY_STAGE = {
    "toxicity": {n: insulting(n) for n in range(100, 130)},
    "quality_rules": {
        200: None,
        201: "",
        202: prose(202).upper(),
        203: "buy now " * 99,
    },
    "exact_dedup": {
        300: CLEAN_DOCS[3],
        301: CLEAN_DOCS[4].replace(" ", "\n", 5),
        7: CLEAN_DOCS[7],
    },
    "near_dedup": {
        400: apply_random_edits(CLEAN_DOCS[5], 1, 2),
        401: CLEAN_DOCS[60] + " and an ending",
    },
}


def write_inputs(spark, input_dir, doc_rows, label_rows):
    docs = documents(
        spark, [text for _, text in doc_rows], [doc_id for doc_id, _ in doc_rows]
    )
    with_conflicting_columns(docs).write.parquet(input_path(input_dir, "documents"))
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    labels.write.parquet(input_path(input_dir, "labels"))
    return str(input_dir)


@pytest.fixture
def folder(spark, tmp_path):
    doc_rows = [
        *CLEAN_DOCS.items(),
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs.items()),
    ]
    label_rows = [(n, 0) for n in range(50)] + [(n, 1) for n in range(100, 125)]
    return write_inputs(spark, tmp_path, doc_rows, label_rows)


def test_each_stage_removes_only_expected_documents(
    spark, folder, staging, library_ids
):
    docs = input_df = spark.read.parquet(input_path(folder, "documents"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected = input_df.collect()
    for name, stage in filter_stages:
        docs = staging.freeze(stage(spark, docs, folder))
        for doc_id in BAD_DOCS_BY_STAGE[name]:
            expected.remove(next(row for row in expected if row.doc_id == doc_id))
        assert docs.dtypes == input_df.dtypes
        assert sorted(map(str, docs.collect())) == sorted(map(str, expected)), name

    reconstructed = dict.fromkeys(CLEAN_DOCS, b"")
    for doc_id, _, ids in rows(
        pack_stage(spark, docs, folder), "doc_id", "start", "ids"
    ):
        reconstructed[doc_id] += ids
    assert reconstructed == {
        doc_id: packed([*library_ids(text), 2]) for doc_id, text in CLEAN_DOCS.items()
    }


def test_run_packs_clean_documents_and_deletes_staged_texts(spark, folder, shared):
    pieces = corpus_pipeline.run(spark, folder)
    assert {doc_id for (doc_id,) in rows(pieces, "doc_id")} == set(CLEAN_DOCS)
    staged_columns = {
        name
        for path in shared.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }
    assert "ids" in staged_columns and "text" not in staged_columns


def test_packing_emits_only_end_token_for_null_and_empty_texts(spark):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, [None, ""]).coalesce(1), ""
    )
    assert rows(pieces, "doc_id", "ids") == [(0, packed([2])), (1, packed([2]))]


def test_run_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).isEmpty()
