"""Tests for language identification using prediction by partial matching (PPM)."""

from __future__ import annotations

import os
import zlib

import pytest

from fleetwake.llm import language_id
from fleetwake.llm.language_id import fit_languages, identify_languages
from fleetwake.llm.queries import document_languages
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame

TRAINING_TEXTS = {
    "en": ["the cat sat on the mat", "then the other one left", "a"],
    "xx": [generate_text(1, 40), generate_text(2, 3)],
}


def make_labelled_df(spark, pairs):
    return frame(spark, pairs, "lang string, text string")


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(language_id, "_STRIPE_BYTES", 1021)
    pairs = [
        (language, text) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    models = fit_languages(
        make_labelled_df(
            spark, [*pairs, pairs[0], (None, "no label"), ("zz", None), ("zz", "")]
        ),
        order,
    )
    assert list(models.trees) == ["en", "xx"]

    records = [(1, "the mat"), (2, "t"), (3, "12 34!"), (4, "漢字"), *EDGE_CASE_RECORDS]
    rows = identify_languages(
        with_clashing_columns(documents(spark, records).coalesce(1)), models
    ).collect()
    texts = [(row.text or "").encode() for row in rows]
    for language, training_texts in TRAINING_TEXTS.items():
        expected = plainly.code_bits(
            [text.encode() for text in training_texts], texts, order
        )
        assert [row.code_bits[language] for row in rows] == pytest.approx(
            expected, rel=1e-7
        )
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred == (
            min(row.code_bits, key=row.code_bits.get) if has_letter else "und"
        )
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
    assert len(rows) == len(records) and {row.bits for row in rows} == {"mine"}


def test_ties_are_broken_alphabetically(spark):
    models = fit_languages(make_labelled_df(spark, [("b", "same"), ("a", "same")]))
    (row,) = identify_languages(documents(spark, [(1, "some")]), models).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    models = fit_languages(make_labelled_df(spark, []))
    assert {
        row.lang_pred
        for row in identify_languages(
            documents(spark, EDGE_CASE_RECORDS), models
        ).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), models).collect() == []


def test_training_sample_is_bounded_and_covers_every_language(spark):
    pairs = [
        *(("big", generate_text(seed, 20)) for seed in range(600)),
        ("long", generate_text(0, 3000)),
        ("small", "tiny"),
    ]
    trees = fit_languages(
        make_labelled_df(spark, pairs), order=0, sample_bytes=10_000
    ).trees
    sampled_bytes = {language: tree["counts"].sum() for language, tree in trees.items()}
    assert (
        7_000 < sampled_bytes["big"] <= 10_000
        and sampled_bytes["small"] == 4
        and sampled_bytes["long"] > 10_000
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and sum(is_correct) >= 0.97 * len(is_correct)
