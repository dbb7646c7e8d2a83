"""Test the corpus pipeline, running each stage on the output of the previous one."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text
from tests.support import create_df
from truetally.sources.scratch import materialize

PASSAGE = random_text(500, 20)
FOOTER = "all rights reserved by nobody"
CLEAN_DOCS = [
    (doc_id, f"{random_text(doc_id, 60)}\n{random_text(doc_id + 100, 60)}")
    for doc_id in range(40)
]
# Deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (doc_id, random_text(doc_id, 60).upper().replace(" ", "!! "))
    for doc_id in range(40, 70)
]
EDGE_CASE_DOCS = [
    (70, None),
    (71, ""),
    (None, random_text(72, 50)),
    (73, random_text(73, 20_000)),
]
EDGE_CASE_DOCS += [(74, random_text(74, 50))] * 2
INJECTED_DOCS = [
    (80, CLEAN_DOCS[0][1]),
    (81, f"{random_text(81, 60)}\n{FOOTER}"),
    (82, f"{random_text(82, 60)}\n{FOOTER}"),
    (83, CLEAN_DOCS[1][1].replace("\n", " ")),
    (84, f"{random_text(84, 60)} {PASSAGE}"),
]


def write_corpus(spark, data_dir, docs) -> str:
    tables = {
        "documents": documents(spark, docs).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_df(
            spark, "doc_id long, quality int", [(n, int(n < 40)) for n in range(70)]
        ),
        "benchmark": create_df(spark, "item_id long, text string", [(1, PASSAGE)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS + INJECTED_DOCS
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs_df.schema
    expected_ids = [row.doc_id for row in docs_df.collect()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 70), [80], [74, 83], [84]]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        output_rows = docs_df.collect()
        assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
            expected_ids, key=str
        ), name
        assert docs_df.schema == schema
        assert all(
            row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS
        )
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )
    assert [row.doc_id for row in output_rows if FOOTER in (row.text or "")] == [81]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(expected_ids)


@pytest.mark.parametrize(("texts", "lengths"), [([], []), ([(1, None)], [1])])
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, texts, lengths):
    chunks_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert [chunk.length for chunk in chunks_df.collect()] == lengths
