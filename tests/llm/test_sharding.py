"""Tests for sharding by histogram sort."""

from __future__ import annotations

import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetwake.llm.queries import document_shards
from fleetwake.llm.sharding import shard_documents, write_shards
from tests.llm.made_up import EDGE_CASE_RECORDS, documents, with_clashing_columns


def has_contiguous_slots(sharded_pdf: pd.DataFrame) -> bool:
    return all(
        sorted(group["slot"]) == list(range(len(group)))
        for _, group in sharded_pdf.groupby("shard")
    )


def make_skewed_documents(spark):
    """Build a corpus in which one third of the documents have the same text."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', repeat('é', int(id % 41))) AS text"
    )


def test_shard_sizes_meet_tolerance_with_one_shuffle_and_no_python_udf(spark):
    sharded_df = shard_documents(make_skewed_documents(spark), 3, tolerance=1e-3)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    sharded_pdf = sharded_df.drop("text").toArrow().to_pandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == [0, 1, 2] and (abs(sizes / sizes.mean() - 1) <= 1e-3).all()
    )
    assert (
        sharded_pdf["doc_id"].is_unique
        and len(sharded_pdf) == 60_000
        and has_contiguous_slots(sharded_pdf)
    )


def test_skewed_key_produces_sorted_shards_balanced_within_one_row(spark):
    sort_key = "if(doc_id < 5, doc_id - 9223372036854775807, doc_id * doc_id * doc_id)"
    sharded_pdf = (
        shard_documents(make_skewed_documents(spark), 5, 0, sort_key)
        .drop("text")
        .toArrow()
        .to_pandas()
    )
    assert sharded_pdf.sort_values(["shard", "slot"])["doc_id"].is_monotonic_increasing
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (abs(sizes - sizes.mean()) <= sharded_pdf["size"].max()).all()


def test_hot_key_is_split_across_balanced_shards(spark):
    sort_key = "if(doc_id % 3 = 0, doc_id, 9223372036854775807)"
    sharded_pdf = (
        shard_documents(make_skewed_documents(spark), 6, 1e-3, sort_key)
        .drop("text")
        .toArrow()
        .to_pandas()
    )
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 6
        and (abs(sizes / sizes.mean() - 1) <= 1e-3).all()
        and has_contiguous_slots(sharded_pdf)
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    sharded_pdf = shard_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_RECORDS)), 24
    ).toPandas()
    assert sorted(sharded_pdf["size"]) == sorted(
        len((text or "").encode()) + 8 for _, text in EDGE_CASE_RECORDS
    )
    assert (
        has_contiguous_slots(sharded_pdf) and sharded_pdf["shard"].between(0, 23).all()
    )
    assert set(sharded_pdf["key"]) == set(sharded_pdf["row"]) == {"mine"}
    assert shard_documents(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        shard_documents(documents(spark, []), 0)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shard_documents(make_skewed_documents(spark).limit(500), 2),
        str(tmp_path / "shards"),
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in (tmp_path / "shards/shard=1").glob("*.parquet")
    ]
    slots = sum(sorted(slots_per_file), [])
    assert len(slots_per_file) > 1 and slots == list(range(len(slots)))


def test_query_assigns_every_document_to_balanced_shards(
    spark, corpus_dir, corpus_texts
):
    sharded_pdf = document_shards(spark, corpus_dir).toPandas()
    assert dict(zip(sharded_pdf["doc_id"], sharded_pdf["text_crc32"])) == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in corpus_texts.items()
    }
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        has_contiguous_slots(sharded_pdf)
        and (abs(sizes - sizes.sum() / 24) <= sharded_pdf["size"].max()).all()
    )
