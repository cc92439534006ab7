"""Tests for benchmark decontamination."""

from __future__ import annotations

import random

import pytest

from fleetwake.llm.decontamination import find_contamination
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame

# Synthetic benchmark items: long and short texts, shared n-grams, a duplicate row, a null ID and items without words.
BENCHMARK_ITEMS = [
    *((item_id, generate_text(item_id, 25)) for item_id in (2, 10, 11)),
    (3, f"{generate_text(2, 25)} and more"),
    (4, "Forty-Two"),
    (4, "Forty-Two"),
    (5, "x"),
    (6, "la " * 12),
    (None, generate_text(12, 14)),
    (7, None),
    (8, " ... "),
]


def benchmark(spark, items):
    return frame(spark, items, "item_id bigint, text string")


def make_contaminated_records():
    rng = random.Random(0)
    texts = [text for _, text in BENCHMARK_ITEMS if text]
    leaks = [
        " ".join(rng.choice(texts).split()[rng.randrange(3) : rng.randrange(8, 26)])
        for _ in range(60)
    ]
    perturbed = [
        leak.replace(" ", rng.choice([" ", ", ", "\n", "_"])).replace("k", "K")
        for leak in leaks
    ]
    item_words = generate_text(10, 25).split()
    edge_cases = [
        " ".join(item_words[:6]),
        " ".join(item_words[6:12]),
        "forty",
        "two",
        "xforty two",
        "TÚ",
        "la " * 40,
        "x",
    ]
    return [
        *enumerate(
            [
                f"{generate_text(100 + i, 9)} {leak}.{generate_text(i + 200, 5)}"
                for i, leak in enumerate(perturbed)
            ]
            + edge_cases
        )
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_hit_spans_and_item_ids_match_reference(spark, block_bytes):
    records = [*make_contaminated_records(), *EDGE_CASE_RECORDS]
    source_df = with_clashing_columns(documents(spark, records).coalesce(1))
    rows = find_contamination(
        source_df, benchmark(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(records) and 20 < sum(row.contaminated for row in rows) < 70
    for row in rows:
        n_words, hits, item_ids = plainly.contamination(row.text, BENCHMARK_ITEMS, 10)
        assert [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ] == hits
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hits),
            item_ids,
            bool(hits),
        )
        assert row.spans == "mine"


def test_handles_empty_tables(spark):
    rows = find_contamination(
        documents(spark, EDGE_CASE_RECORDS), benchmark(spark, [])
    ).collect()
    assert [row.contaminated for row in rows] == [False] * len(EDGE_CASE_RECORDS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, corpus_dir):
    corpus_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    clean_df = find_contamination(corpus_df, benchmark(spark, BENCHMARK_ITEMS)).filter(
        "NOT contaminated"
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
