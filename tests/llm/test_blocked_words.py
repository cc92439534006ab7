"""Tests for learning blocked words from toxicity labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetwake.llm.blocked_words import learn_blocked_words
from fleetwake.llm.quality import Rule, evaluate_rules
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame

# Synthetic documents with invented insults. The second insult appears in two thirds of the toxic documents.
TOXIC_RECORDS = [
    (
        1000 + i,
        f"{generate_text(i, 30)} Grömpf! {generate_text(100 + i, 30)}{' (zonk)' * (i < 10)}",
    )
    for i in range(15)
]
CLEAN_RECORDS = [(2000 + i, generate_text(200 + i, 60)) for i in range(30)]


def labels(spark, toxic, clean, extra_rows=()):
    rows = [
        (doc_id, label)
        for label, records in ((1, toxic), (0, clean))
        for doc_id, _ in records
    ]
    return frame(spark, [*rows, *extra_rows], "doc_id bigint, toxic int")


def test_learns_toxic_words_in_descending_score_order(spark):
    corpus_df = documents(spark, TOXIC_RECORDS + CLEAN_RECORDS)
    labels_df = labels(spark, TOXIC_RECORDS, CLEAN_RECORDS)
    assert learn_blocked_words(corpus_df, labels_df) == ["grömpf", "zonk"]
    assert learn_blocked_words(corpus_df.repartition(5), labels_df, max_words=1) == [
        "grömpf"
    ]
    assert learn_blocked_words(corpus_df, labels_df, sample_documents=3) == []


def test_near_duplicates_do_not_add_or_remove_blocked_words(spark):
    toxic = TOXIC_RECORDS + [
        (3000 + i, f"{i} the weather is fine {i}") for i in range(100)
    ]
    clean = CLEAN_RECORDS + [
        (4000 + i, f"{i} never say zonk again") for i in range(100)
    ]
    assert learn_blocked_words(
        documents(spark, toxic + clean), labels(spark, toxic, clean)
    ) == ["grömpf", "zonk"]


def test_handles_edge_case_rows(spark):
    corpus_df = with_clashing_columns(
        documents(
            spark,
            [
                *TOXIC_RECORDS,
                *TOXIC_RECORDS,
                *CLEAN_RECORDS,
                *EDGE_CASE_RECORDS,
                (7001, None),
                (7002, ""),
            ],
        )
    )
    labels_df = labels(
        spark,
        TOXIC_RECORDS,
        TOXIC_RECORDS + CLEAN_RECORDS,
        [(None, 1), (2000, None), (7001, 1), (7002, 1), (7003, 1)],
    )
    blocked_words = learn_blocked_words(
        corpus_df.withColumn("toxic", F.lit(1)),
        labels_df.withColumn("text", F.lit("mine")),
    )
    assert blocked_words == ["grömpf", "zonk"]


@pytest.mark.parametrize(
    ("records", "toxic", "clean"),
    [
        ([], TOXIC_RECORDS, CLEAN_RECORDS),
        (TOXIC_RECORDS, TOXIC_RECORDS, []),
        (CLEAN_RECORDS, [], []),
    ],
)
def test_returns_no_words_when_a_class_is_missing(spark, records, toxic, clean):
    assert (
        learn_blocked_words(documents(spark, records), labels(spark, toxic, clean))
        == []
    )


def test_pipeline_drops_unlabelled_documents_with_learned_words(spark, tmp_path):
    documents(spark, TOXIC_RECORDS + CLEAN_RECORDS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels(spark, TOXIC_RECORDS, CLEAN_RECORDS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    unlabelled_df = documents(
        spark,
        [(1, generate_text(900, 50)), (2, f"Zonk, {generate_text(901, 50)} grömpf")],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_quality(
            spark, unlabelled_df, str(tmp_path)
        ).collect()
    ] == [1]


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    corpus_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    blocked_words = learn_blocked_words(corpus_df, labels_df.filter(~is_held_out))
    evaluated_df = evaluate_rules(
        corpus_df.join(labels_df.filter(is_held_out), "doc_id"), blocked_words
    ).filter("n_words >= 20")
    flagged_rate = F.avg(
        (F.col("failures").bitwiseAND(Rule.BLOCKED_WORDS.value) != 0).cast("int")
    )
    rate_by_label = dict(evaluated_df.groupBy("toxic").agg(flagged_rate).collect())
    assert rate_by_label[1] >= 0.9 and rate_by_label[0] <= 0.005
