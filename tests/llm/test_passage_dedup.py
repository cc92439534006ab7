"""Tests for passage deduplication using suffix arrays."""

from __future__ import annotations

import hashlib
import random
from itertools import batched

import numpy as np
import pytest

from fleetwake.llm import passage_dedup
from fleetwake.llm.passage_dedup import dedup_passages
from fleetwake.llm.queries import deduplicated_passages
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)


def reference_dedup_results(texts, window):
    """Yield the removed byte positions, the number of removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    for data, removed in zip(
        encoded, plainly.find_repeated_byte_positions(encoded, window)
    ):
        n_spans = int((np.diff(removed, prepend=-2) > 1).sum())
        yield removed, n_spans, np.delete(
            np.frombuffer(data, np.uint8), removed
        ).tobytes()


def assert_matches_reference(rows, window):
    for row, (removed, n_spans, remaining) in zip(
        rows, reference_dedup_results([row.text for row in rows], window)
    ):
        assert [
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        ] == removed
        assert (row.n_removed, len(row.removed_spans), bytes(row.kept)) == (
            len(removed),
            n_spans,
            remaining,
        )


@pytest.mark.parametrize("window", [1, 14, 50])
def test_removes_duplicate_passages_within_and_across_documents(
    spark, monkeypatch, window
):
    monkeypatch.setattr(passage_dedup, "_STRIPE_WINDOWS", 97)
    rng = random.Random(window)
    shared_passages = [generate_text(seed, 14) for seed in range(6)]
    parts = [
        rng.choice(
            [generate_text(seed, 5), rng.choice(shared_passages)[: rng.randrange(99)]]
        )
        for seed in range(100, 280)
    ]
    texts = [
        *map("".join, batched(parts, 6)),
        *("".join(rng.choices("éè", k=60)) for _ in range(10)),
        *(chr(65 + extra) * (window + extra - 1) for extra in range(3)),
        *(generate_text(50 + size, 30)[:size] * 9 for size in (2, 6, 7, 31)),
        "z" * 3000,
    ]
    rows = dedup_passages(
        documents(spark, enumerate(texts)).coalesce(2), window
    ).collect()
    assert len(rows) == len(texts)
    assert_matches_reference(rows, window)


def test_splitting_skewed_passage_group_preserves_results(spark):
    passage = generate_text(0, 30)
    texts = [
        f"{generate_text(i, 12)}{passage[i % 3 :] if i % 4 else ''}{generate_text(i + 500, 12)}"
        for i in range(1, 120)
    ]
    assert_matches_reference(
        dedup_passages(
            documents(spark, enumerate(texts)), 60, group_bytes=400
        ).collect(),
        60,
    )


def test_handles_edge_case_rows(spark):
    records = [*EDGE_CASE_RECORDS, (1, generate_text(904, 30_000)[100_000:101_000])]
    rows = dedup_passages(with_clashing_columns(documents(spark, records))).collect()
    assert len(rows) == len(records) and {row.passage for row in rows} == {"mine"}
    assert_matches_reference(rows, 400)
    assert dedup_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir, corpus_texts):
    expected = zip(
        corpus_texts.items(), reference_dedup_results(corpus_texts.values(), 400)
    )
    assert sorted(deduplicated_passages(spark, corpus_dir).collect()) == [
        (
            doc_id,
            len(text.encode()),
            len(removed),
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (removed, n_spans, remaining) in expected
    ]
