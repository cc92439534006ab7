"""Detect benchmark contamination in documents using multi-pattern search (Wu and Manber, 1994).

The patterns are the benchmark's word windows (n-grams). They are broadcast in blocks of bounded size,
so the search itself does not shuffle the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetwake.functions.columns import named_columns
from fleetwake.llm.arrays import (
    Words,
    lists,
    parent_indices,
    concat_ranges,
    make_struct_array,
    build_translation_table,
)
from fleetwake.llm.rows import (
    document_key,
    map_blocks,
    merge_spans,
    sum_span_lengths,
    unnest_columns,
    encode_utf8,
    nest_columns,
)
from fleetwake.llm.wu_manber import compile_patterns, find_patterns
from fleetwake.session import write_scratch_table

# Every non-alphanumeric ASCII character is a word separator.
_TRANSLATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_MATCH_SCHEMA = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
_SCAN_BLOCK_BYTES = 4 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or all words of a
    shorter item. ``hit_spans`` are the merged ranges of word positions covered by matching windows, and
    ``item_ids`` lists the matched items as sorted strings. The corpus is scanned once per ``block_bytes``
    of benchmark text, and the result does not depend on that size.

    In either table, a null or empty text has no words, and long texts are not truncated. An item with
    a null id produces hits but is not listed; duplicate items are listed once. Every document row produces
    one output row regardless of its id, and an empty benchmark flags no documents. Other columns are
    preserved unless their names collide with an output column.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    rows = nest_columns(documents).withColumn("document", document_key())
    match_cols = (
        _build_match_column(spark, block, window_words)
        for block in _benchmark_blocks(benchmark, block_bytes)
    )
    matches = rows.withColumn("found", next(match_cols)).select(
        "row", "document", "found.*"
    )

    # For the remaining blocks, materialize only the few matches and join them to the first block's results.
    extra_matches = [
        write_scratch_table(
            rows.withColumn("found", match_col)
            .filter("size(found.spans) > 0")
            .select("document", "found.*")
        )
        for match_col in match_cols
    ]
    if extra_matches:
        match_aggs = named_columns(
            more_spans="flatten(collect_set(spans))",
            more_items="flatten(collect_set(items))",
        )
        matches = matches.join(
            reduce(DataFrame.union, extra_matches).groupBy("document").agg(*match_aggs),
            "document",
            "left",
        )
        matches = matches.withColumns(
            {
                name: F.coalesce(F.concat(name, f"more_{name}"), name)
                for name in ("spans", "items")
            }
        )

    return unnest_columns(
        matches.withColumn("merged", merge_spans(F.col("spans"))),
        n_words="n_words",
        hit_spans="merged",
        n_hit=sum_span_lengths("merged"),
        item_ids="array_sort(array_distinct(array_compact(items)))",
        contaminated="size(spans) > 0",
    )


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield the benchmark items in one or more blocks. Only a single-item block can exceed ``block_bytes``."""
    block, size = [], 0
    for item in benchmark.select(
        *named_columns(item_id="string(item_id)", text=encode_utf8("text"))
    ).toLocalIterator():
        item_size = len(item.text) + len(item.item_id or "") + 1
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item_size
    yield block


def _build_match_column(
    spark: SparkSession, items: list[Row], window_words: int
) -> Column:
    index = spark.sparkContext.broadcast(_index_windows(items, window_words))
    return map_blocks(
        lambda texts: _scan_texts(texts, **index.value),
        encode_utf8("row.text"),
        _MATCH_SCHEMA,
        _SCAN_BLOCK_BYTES,
    )


def _index_windows(items: list[Row], window_words: int) -> dict:
    """Compile one pattern per distinct window and build an inverted index from patterns to items.

    A pattern includes its surrounding spaces, so it only matches whole words.
    """
    words = Words.of(
        pa.array([bytes(item.text) for item in items], pa.large_binary()),
        _TRANSLATION_TABLE,
    )
    item_idx, word_starts, word_ends = words.windows(window_words)
    byte_starts = words.spaces[word_starts]
    byte_ends = words.spaces[word_ends] + 1
    text = words.data.tobytes()
    digests = np.fromiter(
        (
            xxh3_128_digest(text[start:end])
            for start, end in zip(byte_starts, byte_ends)
        ),
        "S16",
        len(byte_starts),
    )
    _, unique_idx, pattern_idx = np.unique(
        digests, return_index=True, return_inverse=True
    )
    pattern_idx, item_idx = np.divmod(
        np.unique(pattern_idx * len(items) + item_idx), max(len(items), 1)
    )
    return {
        "patterns": compile_patterns(
            words.data, byte_starts[unique_idx], (byte_ends - byte_starts)[unique_idx]
        ),
        "widths": (word_ends - word_starts)[unique_idx],
        "item_offsets": np.searchsorted(pattern_idx, np.arange(len(unique_idx) + 1)),
        "items": item_idx,
        "item_ids": pa.array([item.item_id for item in items], pa.string()),
    }


def _scan_texts(
    texts: pa.Array,
    patterns: dict,
    widths: np.ndarray,
    item_offsets: np.ndarray,
    items: np.ndarray,
    item_ids: pa.Array,
) -> pa.Array:
    words = Words.of(texts, _TRANSLATION_TABLE)
    match_offsets, pattern_idx = find_patterns(patterns, words.data)
    word_idx = np.searchsorted(words.spaces, match_offsets)
    text_idx = np.searchsorted(words.firsts, word_idx, "right") - 1
    in_one_text = word_idx + widths[pattern_idx] <= words.firsts[text_idx + 1]
    text_idx = text_idx[in_one_text]
    pattern_idx = pattern_idx[in_one_text]
    word_idx = word_idx[in_one_text]
    start = word_idx - words.firsts[text_idx]
    spans = lists(
        text_idx,
        len(texts),
        make_struct_array(start=start, end=start + widths[pattern_idx]),
    )

    text_idx, pattern_idx = np.unique([text_idx, pattern_idx], axis=1)
    counts = item_offsets[pattern_idx + 1] - item_offsets[pattern_idx]
    text_idx, item_idx = np.unique(
        [
            text_idx[parent_indices(counts)],
            items[concat_ranges(item_offsets[pattern_idx], counts)],
        ],
        axis=1,
    )
    return make_struct_array(
        n_words=np.diff(words.firsts),
        spans=spans,
        items=lists(text_idx, len(texts), item_ids.take(item_idx)),
    )
