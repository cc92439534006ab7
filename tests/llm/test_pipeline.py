"""Tests for the five-stage corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetwake.session import write_scratch_table
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame

FOOTER = "All rights reserved by the makers of this page"
QUESTION = generate_text(77, 15)

# Synthetic documents. Documents 3 to 6 should each be dropped by a different stage.
RECORDS = [
    (1, f"{generate_text(1, 3000)}\n{FOOTER}"),
    (2, f"{generate_text(2, 60)}\n{FOOTER}!"),
    (3, "too short"),
    (4, generate_text(2, 60)),
    (5, f"{generate_text(1, 3000)} with more"),
    (6, f"{generate_text(6, 40)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, RECORDS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    frame(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_filter_stage_drops_expected_document(spark, folder):
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    for dropped_id, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 3):
        docs_df = write_scratch_table(stage(spark, docs_df, folder))
        assert docs_df.dtypes == source_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == [
            1,
            2,
            *range(dropped_id + 1, 7),
        ]
    assert sorted(docs_df.collect()) == [
        (*RECORDS[0], len(RECORDS[0][1])),
        (2, generate_text(2, 60), len(generate_text(2, 60))),
    ]


def test_run_packs_remaining_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in pieces} == {1, 2} and all(
        row.offset + row.length <= 2048 for row in pieces
    )


@pytest.mark.parametrize(("position", "kept"), [(0, 5), (1, 10), (2, 6), (3, 10)])
def test_filters_handle_edge_case_rows_and_preserve_extra_columns(
    spark, folder, position, kept
):
    source_df = with_clashing_columns(documents(spark, EDGE_CASE_RECORDS))
    result_df = corpus_pipeline.STAGES[position][1](spark, source_df, folder)
    assert result_df.columns == source_df.columns
    assert [tuple(row)[2:] for row in result_df.collect()] == [
        ("mine",) * len(CLASHING_COLUMNS)
    ] * kept


def test_packing_handles_edge_case_rows(spark, folder):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, with_clashing_columns(documents(spark, EDGE_CASE_RECORDS)), folder
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_RECORDS)


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).collect() == []
