"""Token counts cached by content digest."""

from __future__ import annotations

import pytest

from fleetwake.llm.queries import DOCUMENT_TOKENIZER, document_token_counts
from fleetwake.llm.token_counts import count_tokens
from fleetwake.llm.tokenizing import Vocabulary
from tests.llm import plainly
from tests.llm.made_up import EDGE_CASE_RECORDS, documents, with_clashing_columns


def reference_counts(records, tokenizer_name=DOCUMENT_TOKENIZER):
    return sorted(
        (
            (
                i,
                len((text or "").encode()),
                len(plainly.token_ids(tokenizer_name, text)),
            )
            for i, text in records
        ),
        key=str,
    )


def counts(source_df, cache_dir, tokenizer_name=DOCUMENT_TOKENIZER):
    return sorted(
        map(
            tuple,
            count_tokens(
                source_df, Vocabulary.load(tokenizer_name), str(cache_dir)
            ).collect(),
        ),
        key=str,
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    records = [
        *EDGE_CASE_RECORDS,
        (1, "a  b"),
        (2, "a b"),
        (3, " a\tb\n"),
        (4, "a<|endoftext|>b"),
    ]
    for tokenizer_name in (
        DOCUMENT_TOKENIZER,
        "byte_bpe_50k.json",
        "piece_bpe_32k.model",
    ):
        source_df = with_clashing_columns(documents(spark, records))
        assert counts(
            source_df, tmp_path / "cache", tokenizer_name
        ) == reference_counts(records, tokenizer_name)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache_dir = tmp_path / "cache"
    first_batch = [(1, "one two"), (2, "one two"), (3, "one \n two "), (4, "three")]
    second_batch = [(5, "three"), (6, "four")]
    for records, expected_entries in (
        (first_batch, 2),
        (second_batch, 3),
        (first_batch + second_batch, 3),
    ):
        assert counts(documents(spark, records), cache_dir) == reference_counts(records)
        assert spark.read.parquet(str(cache_dir)).count() == expected_entries


def test_reuses_cached_counts_and_tolerates_duplicate_entries(spark, tmp_path):
    source_df = documents(spark, [(1, "one two")])
    counts(source_df, tmp_path / "real")
    altered_cache_df = spark.read.parquet(str(tmp_path / "real")).selectExpr(
        "content", "99L AS n_tokens", "tokenizer"
    )
    altered_cache_df.union(altered_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "altered")
    )
    assert counts(source_df, tmp_path / "altered") == [(1, 7, 99)]


def test_handles_empty_input_and_rejects_unknown_vocabulary_file(spark, tmp_path):
    assert counts(documents(spark, []), tmp_path / "cache") == []
    with pytest.raises(ValueError):
        Vocabulary.load("ranks.txt")


def test_query_matches_reference_on_recorded_corpus(spark, corpus_dir, corpus_texts):
    rows = document_token_counts(spark, corpus_dir).collect()
    assert sorted((tuple(row)[:3] for row in rows), key=str) == reference_counts(
        corpus_texts.items()
    )
    assert all(row.over_limit == (row.n_tokens > 2048) for row in rows)
