"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    create_labels_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def write_input_tables(spark, data_dir, rows, labels, items) -> str:
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "score", "digest", "kept", "ids"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = corpus(spark, enumerate(items)).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]
    junk_rows = [
        (doc_id, generate_text(doc_id, 50).upper().replace(" ", "!! "))
        for doc_id in range(30, 40)
    ]
    item = generate_text(99, 20)
    injected_rows = [
        (50, clean_rows[0][1]),
        (51, mutate_text(clean_rows[1][1], 1, 2)),
        (52, f"{generate_text(52, 99)} {item}"),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 38)]
    data_dir = write_input_tables(
        spark, tmp_path, [*clean_rows, *junk_rows, *injected_rows], labels, [item]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30, 40), [0], [51], [52]]
    ):
        expected = [row for row in docs_df.collect() if row.doc_id not in removed_ids]
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert_same_rows(docs_df, expected)


def test_edge_case_documents_are_deduplicated_and_encoded_losslessly(spark, tmp_path):
    tokens_df = corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS, [], [None])
    )
    expected_doc_ids = [-1, -3, None, -5, -6, -6, -7, -8, -9]
    assert_same_rows(
        tokens_df.select("doc_id", "lossless"),
        [(doc_id, True) for doc_id in expected_doc_ids],
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert (
        tokens_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and tokens_df.count() == 0
    )
