"""Cached token counts, so that no content is encoded twice by the same tokenizer.

The cache is an append-only Parquet table of content digests and counts, partitioned by tokenizer
version. Concurrent runs or retries after a failure may append duplicate entries, which do not affect
the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.llm.rows import map_blocks, release_shuffle_files, encode_utf8
from fleetwake.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary
from fleetwake.operators.joins import hot_key_join
from fleetwake.session import write_scratch_table

_CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Cache misses are deduplicated, tokenized and appended to the cache before this returns. If there are no
    misses, no text is shuffled or tokenized. The cache directory is created on the first write.

    Null text is treated as empty, and long texts are not truncated. Each input row produces one output row,
    regardless of its id or any duplicates. Empty input returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    cache_key = _content_digest(vocabulary)
    digest_columns = named_columns(
        n_bytes=F.octet_length(encode_utf8("text")).cast("bigint"), content=cache_key
    )
    digests = write_scratch_table(documents.select("doc_id", *digest_columns))
    cached_counts = _read_cached_counts(spark, vocabulary, cache_dir)
    cache_misses = write_scratch_table(
        digests.select("content").distinct().join(cached_counts, "content", "left_anti")
    )

    if not cache_misses.isEmpty():
        texts = documents.select(
            *named_columns(content=cache_key, text=encode_utf8("text"))
        ).dropDuplicates(["content"])
        get_encoder = vocabulary.for_tasks(spark)
        token_count = map_blocks(
            lambda block: pa.array(np.diff(get_encoder().encode(block)[1])),
            F.col("text"),
            "bigint",
            ENCODE_BATCH_BYTES,
        )
        new_entries = texts.join(cache_misses, "content", "left_semi").select(
            "content",
            *named_columns(n_tokens=token_count, tokenizer=F.lit(vocabulary.version)),
        )
        new_entries.write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
        release_shuffle_files(new_entries)
        cached_counts = _read_cached_counts(spark, vocabulary, cache_dir)

    counts = cached_counts.groupBy("content").agg(
        *named_columns(n_tokens="min(n_tokens)")
    )
    return hot_key_join(digests, counts, ["content"], "left").drop("content")


def _content_digest(vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 of the text, normalising whitespace only if that cannot affect tokenization."""
    text = F.col("text")
    if vocabulary.drops_white_space:
        text = F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
    return F.unhex(F.sha2(encode_utf8(text), 256))


def _read_cached_counts(
    spark: SparkSession, vocabulary: Vocabulary, cache_dir: str
) -> DataFrame:
    try:
        entries = spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return entries.filter(F.col("tokenizer") == vocabulary.version).select(
        "content", "n_tokens"
    )
