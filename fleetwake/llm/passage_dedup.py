"""Exact substring deduplication across a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit in one task, so suffixes are partitioned by content. A
window is a substring of the minimum duplicate length, and its anchor (minimizer) is the smallest hash of
its fixed-length substrings. Equal windows have equal anchors. Consecutive windows usually share an anchor
and form a fragment. Fragments are grouped by anchor, and a suffix array over each group finds all of its
duplicates. An anchor that occurs only once cannot have duplicates, so its bytes are never extracted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import let, named_columns
from fleetwake.llm.arrays import (
    HASH_MULTIPLIER,
    bounded_slices,
    flatten_bytes,
    lists,
    parent_indices,
    concat_ranges,
    make_struct_array,
)
from fleetwake.llm.groups import map_groups
from fleetwake.llm.rows import (
    digest,
    document_key,
    join_document_results,
    map_blocks,
    merge_spans,
    materialize_and_release_shuffle,
    sum_span_lengths,
    unnest_columns,
    encode_utf8,
    nest_columns,
)
from fleetwake.llm.suffix_array import build_lcp_array, build_suffix_array
from fleetwake.operators.joins import hot_key_join, lookup_join
from fleetwake.session import write_scratch_table

_ANCHOR_RUNS_TYPE = (
    "array<struct<anchor: bigint, start: int, size: int, periodic: boolean>>"
)
_STRIPE_WINDOWS = 2**15
_MAX_FRAGMENT_WINDOWS = 1024

# Oversized groups are split again with this many times fewer, and therefore longer, substrings per window.
_ANCHOR_REDUCTION_FACTOR = 16


def dedup_passages(
    documents: DataFrame, min_bytes: int = 400, group_bytes: int = 2 * 2**20
) -> DataFrame:
    """Add ``removed_spans``, their total length ``n_removed``, and ``kept``, the remaining bytes of the text.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere in the
    input, in the same document or another, overlapping or not. All occurrences are removed, and matches
    never cross document boundaries. Spans are maximal and may end inside a character, so ``kept`` is
    binary. ``group_bytes`` limits the size of each suffix array and does not affect the result.

    Null texts are treated as empty, and long texts are searched in full. Ids do not affect the result and
    may be null. Duplicate rows match each other, and each produces an output row. Empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """
    if min_bytes < 1:
        raise ValueError("a passage has at least one byte")
    keyed_docs = nest_columns(documents).withColumn("passage", document_key())
    passages = keyed_docs.select(
        "passage", *named_columns(bytes=encode_utf8("row.text"), copies="1L")
    )
    duplicate_spans = materialize_and_release_shuffle(
        _find_duplicate_spans(
            passages, min_bytes, max(1, min_bytes * 16 // 25), group_bytes
        )
    )
    joined = join_document_results(
        keyed_docs, duplicate_spans, "passage", "left"
    ).withColumn("spans", F.coalesce("spans", F.array()))
    remaining_bytes = let(
        encode_utf8("row.text"), lambda data: _remove_spans(data, F.col("spans"))
    )
    return unnest_columns(
        joined,
        removed_spans="spans",
        n_removed=sum_span_lengths("spans"),
        kept=remaining_bytes,
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, choices: int, group_bytes: int
) -> DataFrame:
    """Return the duplicate ``spans`` of each ``passage`` that has any, given its ``bytes`` and number of ``copies``.

    Each window's anchor is selected from ``choices`` substrings. When ``choices`` is 1, all windows in a
    group are equal.
    """
    fragments = _find_candidate_fragments(passages, window, choices)
    distinct_fragments = fragments.groupBy("anchor", "fragment").agg(
        *named_columns(bytes="first(bytes)", copies="sum(copies)")
    )
    group_sizes = (
        fragments.select("anchor", "fragment", "size")
        .distinct()
        .groupBy("anchor")
        .agg(*named_columns(load="sum(size)"))
    )
    hot_anchors = write_scratch_table(
        group_sizes.filter(f"load > {group_bytes} AND {choices} > 1").select("anchor")
    )

    def find_spans_by_anchor(groups: DataFrame) -> DataFrame:
        schema = "fragment struct<major: bigint, minor: bigint>, spans array<struct<start: int, end: int>>"
        return map_groups(
            groups, "anchor", partial(_find_spans_in_groups, window=window), schema
        )

    if hot_anchors.isEmpty():
        fragment_spans = find_spans_by_anchor(distinct_fragments)
    else:
        distinct_fragments = materialize_and_release_shuffle(distinct_fragments)
        hot_fragments = lookup_join(
            distinct_fragments, hot_anchors, ["anchor"]
        ).selectExpr("fragment AS passage", "bytes", "copies")
        fragment_spans = find_spans_by_anchor(
            lookup_join(distinct_fragments, hot_anchors, ["anchor"], "left_anti")
        )
        fragment_spans = fragment_spans.union(
            _find_duplicate_spans(
                hot_fragments,
                window,
                max(1, choices // _ANCHOR_REDUCTION_FACTOR),
                group_bytes,
            )
        )

    occurrences = hot_key_join(
        fragments.select("passage", "fragment", "start"), fragment_spans, ["fragment"]
    )
    shifted_spans = F.expr(
        "transform(spans, span -> struct(start + span.start AS start, start + span.end AS end))"
    )
    passage_spans = occurrences.groupBy("passage").agg(
        F.flatten(F.collect_set(shifted_spans)).alias("spans")
    )
    return passage_spans.withColumn("spans", merge_spans(F.col("spans")))


def _find_candidate_fragments(
    passages: DataFrame, window: int, choices: int
) -> DataFrame:
    """Return each fragment whose anchor occurs more than once, with its position, ``bytes`` and digest (``fragment``)."""
    runs_col = map_blocks(
        partial(_compute_anchor_runs, window=window, choices=choices),
        F.col("bytes"),
        _ANCHOR_RUNS_TYPE,
    )
    runs = write_scratch_table(
        passages.withColumn("runs", runs_col).select(
            "passage", "copies", F.inline("runs")
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(
        *named_columns(uses="sum(copies + int(periodic))")
    )
    candidate_runs = hot_key_join(
        runs, anchor_counts.filter("uses > 1").select("anchor"), ["anchor"]
    )
    runs_by_passage = materialize_and_release_shuffle(
        candidate_runs.groupBy("passage").agg(
            *named_columns(wanted="collect_set(struct(anchor, start, size))")
        )
    )

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda run: run.withField(
                "bytes", data.substr(run["start"] + 1, run["size"])
            ),
        )

    fragments = F.inline(let(F.col("bytes"), attach_bytes))
    candidates = join_document_results(passages, runs_by_passage, "passage").select(
        "passage", "copies", fragments
    )
    return materialize_and_release_shuffle(
        candidates.withColumn("fragment", digest("bytes"))
    )


def _compute_anchor_runs(texts: pa.Array, window: int, choices: int) -> pa.Array:
    """Return the fragments of each text. A ``periodic`` fragment contains its anchor twice, so it may match itself."""
    data, offsets = flatten_bytes(texts)
    run_starts, anchors, is_periodic = _group_windows_by_anchor(data, window, choices)

    # Runs can cross text boundaries, so clip them to each text they overlap.
    text_starts = offsets[:-1]
    text_ends = offsets[1:] - window + 1
    first_run = np.searchsorted(run_starts, text_starts, "right") - 1
    counts = np.where(
        text_starts < text_ends, np.searchsorted(run_starts, text_ends) - first_run, 0
    )
    text_idx = parent_indices(counts)
    run_idx = concat_ranges(first_run, counts)
    low = np.maximum(run_starts[run_idx], text_starts[text_idx])
    high = np.minimum(
        np.append(run_starts, len(data))[run_idx + 1], text_ends[text_idx]
    )

    counts = -((low - high) // _MAX_FRAGMENT_WINDOWS)
    parent_idx = parent_indices(counts)
    text_idx = text_idx[parent_idx]
    run_idx = run_idx[parent_idx]
    low = low[parent_idx] + concat_ranges(0, counts) * _MAX_FRAGMENT_WINDOWS
    start = low - text_starts[text_idx]
    size = np.minimum(high[parent_idx] - low, _MAX_FRAGMENT_WINDOWS) + window - 1
    fragments = make_struct_array(
        anchor=anchors[run_idx],
        start=np.int32(start),
        size=np.int32(size),
        periodic=is_periodic[run_idx],
    )
    return lists(text_idx, len(texts), fragments)


def _group_windows_by_anchor(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor and periodic flag of each run of consecutive windows sharing an anchor."""
    starts, anchors, periodic_runs = ([np.empty(0, np.int64)] for _ in range(3))
    num_runs = 0
    for chunk_start in range(0, len(data) - window + 1, _STRIPE_WINDOWS):
        first_window = max(chunk_start - 1, 0)
        values = data[first_window : chunk_start + _STRIPE_WINDOWS + window - 1].astype(
            np.uint64
        )
        hashes = (
            _rolling_reduce(values, window - choices + 1, _combine_hashes)
            * np.uint64(HASH_MULTIPLIER)
        ).view(np.int64)
        min_hashes = _rolling_reduce(
            hashes, choices, lambda left, right, _: np.minimum(left, right)
        )
        same_anchor = min_hashes[1:] == min_hashes[:-1]
        run_starts = np.flatnonzero(np.append(chunk_start == 0, ~same_anchor))
        # If the anchor slides out of a window and the next window has the same anchor, it occurs twice in that run.
        repeat_positions = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1])
        )
        periodic_runs.append(
            np.unique(np.searchsorted(run_starts, repeat_positions, "right"))
            + num_runs
            - 1
        )
        starts.append(run_starts + first_window)
        anchors.append(min_hashes[run_starts])
        num_runs += len(run_starts)
    return (
        np.concatenate(starts),
        np.concatenate(anchors),
        np.isin(np.arange(num_runs), np.concatenate(periodic_runs)),
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered length."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(HASH_MULTIPLIER, covered, 2**64)) + right


def _find_spans_in_groups(
    batch: pa.RecordBatch, groups: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the duplicate spans of distinct fragments. Small groups share a suffix array that fits in the CPU cache."""
    offsets = flatten_bytes(batch["bytes"])[1]
    chunks = (
        batch[groups[bounds.start] : groups[bounds.stop]]
        for bounds in bounded_slices(offsets[groups], 2**17)
    )
    spans = pa.concat_arrays(
        [
            _find_spans_in_fragments(chunk["bytes"], chunk["copies"].to_numpy(), window)
            for chunk in chunks
        ]
    )
    return pa.record_batch({"fragment": batch["fragment"], "spans": spans}).filter(
        spans.value_lengths().to_numpy() > 0
    )


def _find_spans_in_fragments(
    fragments: pa.Array, copies: np.ndarray, window: int
) -> pa.Array:
    data, offsets = flatten_bytes(fragments)
    fragment_idx = parent_indices(np.diff(offsets))
    weights = np.where(
        np.arange(len(data)) + window <= offsets[fragment_idx + 1],
        copies[fragment_idx],
        0,
    )

    # Suffixes that start with the same window are adjacent. Windows that cross a fragment boundary have weight 0.
    suffixes = build_suffix_array(data)
    window_ids = np.cumsum(build_lcp_array(data, suffixes) < window)
    weights = weights[suffixes]
    duplicate_starts = np.sort(
        suffixes[(weights > 0) & (np.bincount(window_ids, weights) > 1)[window_ids]]
    )

    first_windows = duplicate_starts[
        np.diff(duplicate_starts + fragment_idx[duplicate_starts], prepend=-2) > 1
    ]
    last_windows = duplicate_starts[
        np.diff(
            duplicate_starts + fragment_idx[duplicate_starts],
            append=np.iinfo(np.int64).max,
        )
        > 1
    ]
    parent_idx = fragment_idx[first_windows]
    spans = make_struct_array(
        start=np.int32(first_windows - offsets[parent_idx]),
        end=np.int32(last_windows + window - offsets[parent_idx]),
    )
    return lists(parent_idx, len(fragments), spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the bytes in ``spans`` removed."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    # Strings are concatenated byte for byte, even when a span splits a multi-byte character.
    return F.array_join(parts, "").cast("binary")
