"""Tests for line deduplication using a segment-based edit-distance join."""

from __future__ import annotations

import random
from itertools import batched

import pytest

from fleetwake.llm.line_dedup import dedup_lines
from fleetwake.llm.queries import deduplicated_lines
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_matches_reference(rows, texts, max_edits, min_length):
    rows = sorted(rows, key=lambda row: row.doc_id)
    assert [row.removed_lines for row in rows] == plainly.removed_lines(
        texts, max_edits, min_length
    )
    for row, text in zip(rows, texts):
        assert row.text == "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if i not in row.removed_lines
        )
        assert row.n_repeated + row.n_similar == len(row.removed_lines)
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert sum(row.n_repeated for row in rows) == len(lines) - len(set(lines))


@pytest.mark.parametrize(("max_edits", "min_length"), [(0, 1), (2, 3), (3, 10)])
def test_near_duplicate_removal_matches_all_pairs_reference(
    spark, max_edits, min_length
):
    rng = random.Random(max_edits)
    originals = [
        *(generate_text(seed, 1 + seed % 5) for seed in range(120)),
        "",
        "  ",
        "aaaaaaaaaaaa",
        "😀" * 11,
    ]
    lines = [
        plainly.add_typos(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(400)
    ]
    texts = ["\n".join(batch) for batch in batched(lines, 8)]
    rows = dedup_lines(
        documents(spark, enumerate(texts)), max_edits, min_length
    ).collect()
    assert_matches_reference(rows, texts, max_edits, min_length)
    assert bool(sum(row.n_similar for row in rows)) == bool(max_edits)


def test_templated_lines_are_split_and_tiled_without_missing_pairs(spark):
    rng = random.Random(5)
    fields = [(rng.randrange(10**5), generate_text(seed, 1)) for seed in range(150)]
    texts = [
        f"Posted as entry {n} of the log\nThe same long opening, then {n % 97}\n{w} by {n}."
        for n, w in fields
    ]
    rows = dedup_lines(
        documents(spark, enumerate(texts)), 2, 5, crowd_lines=24
    ).collect()
    assert_matches_reference(rows, texts, 2, 5)


def test_query_matches_reference_on_sample_corpus(spark, corpus_dir, corpus_texts):
    assert_matches_reference(
        deduplicated_lines(spark, corpus_dir).collect(),
        list(corpus_texts.values()),
        2,
        20,
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(904, 30_000)
    records = [
        *EDGE_CASE_RECORDS,
        (1, f"kept\n{long_line[:90_000]}#{long_line[90_000:]}"),
        (2, f"{generate_text(901, 90)}\n"),
    ]
    rows = dedup_lines(with_clashing_columns(documents(spark, records))).collect()
    changed = {
        (row.doc_id, row.text, row.n_repeated, row.n_similar)
        for row in rows
        if row.removed_lines
    }
    assert changed == {(1, "kept", 0, 1), (None, "", 1, 0)}
    unchanged = [(row.doc_id, row.text) for row in rows if not row.removed_lines]
    assert len(unchanged) == len(records) - 2 and set(unchanged) < set(records)
    assert {row.line for row in rows} == {"mine"}
    assert dedup_lines(documents(spark, [])).collect() == []
