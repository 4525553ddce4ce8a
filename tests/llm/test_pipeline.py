import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import create_df, read_table_rows, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_filter_expected_rows_and_leave_others_unchanged(
    spark, odd_corpus_dir, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path))
    source_rows = read_table_rows(odd_corpus_dir, "documents")
    stage_outputs = [
        set(collect_tuples(spark.read.parquet(f"{tmp_path}/{name}")))
        for name in list(STAGES)[:-1]
    ]
    assert [len(rows) for rows in stage_outputs] == [44, 44, 42, 41]
    assert all(
        after <= before
        for before, after in zip(
            [set(collect_tuples(source_rows)), *stage_outputs], stage_outputs
        )
    )

    clean_texts = [*map(prose, range(40)), prose("long", 30_000)]
    expected_ids = {
        min(row["doc_id"] for row in source_rows if row["text"] == text)
        for text in clean_texts
    }
    assert {doc_id for [doc_id] in collect_tuples(pieces_df, "doc_id")} == expected_ids


def test_classifier_stage_drops_low_quality_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    filtered_df = corpus_pipeline.quality_classifier(spark, docs_df, corpus_dir).join(
        labels_df, "doc_id"
    )
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(
        labels_df.filter("quality = 1"), "doc_id"
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus_dir, stage):
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    )
    result_df = STAGES[stage](spark, docs_df, odd_corpus_dir)
    assert stage == "packing" or result_df.columns == docs_df.columns
    assert {(None,), (50,), (51,)} <= set(collect_tuples(result_df, "doc_id"))


def test_empty_corpus_returns_no_pieces(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
