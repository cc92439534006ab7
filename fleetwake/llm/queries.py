"""Corpus operators with production parameters, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``benchmark.parquet``, ``conversations.parquet`` and optionally
``labels.parquet``. The queries return digests instead of texts or tokens, so that two runs are cheap
to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.llm.blocked_words import DEFAULT_BLOCKED_WORDS, learn_blocked_words
from fleetwake.llm.chat import (
    digest_conversations,
    build_prefix_trees,
    decode_conversations,
)
from fleetwake.llm.decontamination import find_contamination
from fleetwake.llm.language_id import fit_languages, identify_languages
from fleetwake.llm.line_dedup import dedup_lines
from fleetwake.llm.packing import split_into_pieces, pack_pieces
from fleetwake.llm.passage_dedup import dedup_passages
from fleetwake.llm.quality import (
    BASE_RULES,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from fleetwake.llm.rows import encode_utf8
from fleetwake.llm.sharding import shard_documents
from fleetwake.llm.simhash import find_near_duplicates
from fleetwake.llm.token_counts import count_tokens
from fleetwake.llm.tokenizing import Vocabulary
from fleetwake.session import scratch_folder, write_scratch_table

SHARDS = 24
SEQUENCE_TOKENS = 2048
BENCHMARK_WINDOW_WORDS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MAX_LINE_EDITS = 2
PASSAGE_BYTES = 400
DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"

# Equivalent queries in plain DuckDB SQL, run against views of the tables.
CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text(encoding="utf-8")
)
QUALITY_SQL = (
    Path(__file__).with_name("quality_verdicts.sql").read_text(encoding="utf-8")
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of nearly equal byte size."""
    return shard_documents(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        *named_columns(
            text_crc32=F.crc32(encode_utf8("text")),
            law="'bytes'",
            shard="shard",
            slot="slot",
            grown_shard="int(NULL)",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(
        _read_texts(spark, data_dir), benchmark, BENCHMARK_WINDOW_WORDS
    )
    item_columns = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the corpus from model training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)").alias("held_out")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    models = fit_languages(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are within two edits of an earlier line."""
    return dedup_lines(_read_texts(spark, data_dir), MAX_LINE_EDITS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, its failed rules, and whether it passes the standard policy."""
    base_failed = (F.col("failures").bitwiseAND(BASE_RULES.value) != 0).alias(
        "base_failed"
    )
    return apply_policy(_materialize_rule_results(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed,
        "kept",
        "failures",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words each policy would keep without each of its rules."""
    return compute_rule_ablations(_materialize_rule_results(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    vocabulary = Vocabulary.load(DOCUMENT_TOKENIZER)
    counts = count_tokens(
        _read_texts(spark, data_dir), vocabulary, scratch_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte passages that occur more than once, and return counts and a digest per document."""
    return dedup_passages(_read_texts(spark, data_dir), PASSAGE_BYTES).select(
        "doc_id",
        *named_columns(
            n_bytes=F.octet_length(encode_utf8("text")).cast("bigint"),
            n_removed="n_removed",
            n_spans="bigint(size(removed_spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def load_blocked_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the default blocked words, plus words learned from toxic documents if ``data_dir`` has labels."""
    try:
        labels = read_corpus_table(spark, data_dir, "labels")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return list(DEFAULT_BLOCKED_WORDS)
    return sorted(
        {
            *DEFAULT_BLOCKED_WORDS,
            *learn_blocked_words(_read_texts(spark, data_dir), labels),
        }
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Split documents into pieces and pack them, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        documents, Vocabulary.load(DOCUMENT_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees and return digests of the decoded result."""
    vocabulary = Vocabulary.load(CHAT_TOKENIZER)
    return digest_conversations(
        decode_conversations(build_prefix_trees(turns, vocabulary), vocabulary)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_scratch_table(
        evaluate_rules(
            _read_texts(spark, data_dir), load_blocked_words(spark, data_dir)
        ).drop("text")
    )
