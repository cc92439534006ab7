"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous stage.
All stages except the last preserve their input columns. Handling of null and duplicate IDs, long texts,
empty tables and arbitrarily named extra columns is defined by each stage's operator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm import queries
from fleetwake.llm.decontamination import find_contamination
from fleetwake.llm.line_dedup import dedup_lines
from fleetwake.llm.quality import apply_policy, evaluate_rules
from fleetwake.llm.rows import materialize_and_release_shuffle
from fleetwake.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including all with null or empty text.

    If ``sf_dir`` contains labels, words indicative of its toxic documents are also blocked.
    """
    blocked_words = queries.load_blocked_words(spark, sf_dir)
    return _apply_text_operator(
        docs, lambda df: apply_policy(evaluate_rules(df, blocked_words)).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and recompute ``n_chars`` if present.

    A document is dropped only if all its non-blank lines are removed. Null and empty texts are retained.
    """
    is_emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    deduped = _apply_text_operator(
        docs, lambda df: dedup_lines(df, queries.MAX_LINE_EDITS).filter(~is_emptied)
    )
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Identical rows form a cluster, as do empty texts."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are retained."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    window_size = queries.BENCHMARK_WINDOW_WORDS
    return _apply_text_operator(
        docs,
        lambda df: find_contamination(df, benchmark, window_size).filter(
            "NOT contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null or empty text is a single end token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator with passthrough columns temporarily renamed so its output cannot overwrite them."""
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
