"""Exact and near-duplicate line removal using a partition-based edit similarity join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within that edit distance contains one of the
segments unchanged, at nearly the same position. Each distinct line is therefore indexed by its segments
and length, and probes the index with the few substrings that could be a segment of a line of equal or
slightly shorter length. The join uses only hashes. Candidate lines are then fetched and verified.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import let, named_columns
from fleetwake.llm.arrays import parent_indices, pair_chunks
from fleetwake.llm.edit_distance import MAX_EDITS, EditDistanceVerifier
from fleetwake.llm.groups import find_hot_keys, map_tiles
from fleetwake.llm.rows import (
    digest,
    document_key,
    join_document_results,
    materialize_and_release_shuffle,
    unnest_columns,
    nest_columns,
)
from fleetwake.operators.joins import hot_key_join, lookup_join
from fleetwake.session import write_scratch_table

# The two halves of a line's digest.
_LINE_KEYS = ["major", "minor"]

# Keys that are still hot after this many splits fall back to tiled comparison.
_MAX_HOT_KEY_SPLITS = 4


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    crowd_lines: int = 2048,
) -> DataFrame:
    """Remove from ``text`` each line that is an exact or near duplicate of an earlier line in the input.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. Two lines are near duplicates if both
    have at least ``min_length`` code points and they differ by at most ``max_edits`` insertions, deletions
    and substitutions. Blank lines are always kept. ``removed_lines`` lists the zero-based positions of the
    removed lines; ``n_repeated`` counts the exact duplicates among them and ``n_similar`` the rest.
    ``crowd_lines`` is an approximate limit on the number of lines a task compares pairwise, and does not
    affect the result.

    Null and empty texts are unchanged, and long lines are compared in full. Null ids sort last, and a hash
    of the text breaks ties between equal ids. Rows with the same id and text count as one document and get
    the same result. Empty input gives empty output. Other columns are preserved unless they share a name
    with an output column.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"there can be 0 to {MAX_EDITS} edits, and the least length must be larger"
        )
    keyed_docs = nest_columns(documents).withColumn("document", document_key())
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("row.text", "\n")).alias("number", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "digest", digest("line")
    )
    lines = lines.select(
        "digest.*", "line", F.struct("document", "number").alias("place")
    )

    probe_keys = F.when(F.col("size") >= min_length, _keys("line", "0", max_edits))
    keyed_lines = lines.withColumn("size", F.length("line")).withColumn(
        "keys", probe_keys
    )
    distinct_lines = materialize_and_release_shuffle(
        keyed_lines.groupBy(_LINE_KEYS).agg(
            *named_columns(first="min(place)", copies="count(*)", keys="first(keys)")
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        keyed_docs, distinct_lines, max_edits, crowd_lines
    ).selectExpr("place", "false AS exact")

    repeated_lines = distinct_lines.filter("copies > 1").select(*_LINE_KEYS, "first")
    occurrences = write_scratch_table(lines.select(*_LINE_KEYS, "place"))
    exact_duplicates = hot_key_join(
        occurrences, repeated_lines, _LINE_KEYS, condition="place != first"
    ).selectExpr("place", "true AS exact")
    removals = exact_duplicates.union(near_duplicates).groupBy("place.document")
    removals = removals.agg(
        *named_columns(
            numbers="array_sort(collect_set(place.number))",
            n_similar="count_if(NOT exact)",
        )
    )

    joined = join_document_results(
        keyed_docs, write_scratch_table(removals), "document", "left"
    )
    return unnest_columns(
        joined,
        text=F.when(F.isnull("numbers"), F.col("row.text")).otherwise(
            _remove_lines("row.text", F.col("numbers"))
        ),
        removed_lines="coalesce(numbers, array())",
        n_repeated="coalesce(array_size(numbers) - n_similar, 0)",
        n_similar="coalesce(n_similar, 0)",
    )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame, max_edits: int, crowd_lines: int
) -> DataFrame:
    """Return the first occurrence (``place``) of each distinct line that is a near duplicate of an earlier one."""
    members = distinct_lines.filter("keys IS NOT NULL").selectExpr(
        "major AS member", "true AS indexed", "keys", "first"
    )
    candidates = members.select("member", "first").join(
        _compute_blocking_keys(members, max_edits), "member"
    )
    candidates = materialize_and_release_shuffle(
        candidates.groupBy("first.document").agg(
            *named_columns(wanted="collect_list(struct(first AS place, shared))")
        )
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", lines[candidate["place"]["number"]]
            ),
        )

    candidate_lines = join_document_results(keyed_docs, candidates, "document").select(
        F.inline(let(F.split("row.text", "\n"), attach_text))
    )
    candidate_lines = candidate_lines.dropDuplicates(["place"]).selectExpr(
        "*", "line AS rest", "0 AS key", "true AS indexed"
    )
    entries = _split_hot_keys(
        materialize_and_release_shuffle(
            _build_index_entries(candidate_lines, max_edits)
        ),
        max_edits,
        crowd_lines,
    )

    # Also bound the tile size in bytes: each KiB of a long line counts as one line.
    row_weight = F.greatest(F.octet_length("line") / 1024, F.lit(1)) / crowd_lines
    flat_entries = entries.selectExpr(
        "key", "indexed", "binary(line) AS line", "place.document.*", "place.number"
    )
    matches = map_tiles(
        flat_entries,
        "line",
        row_weight,
        partial(_verify_candidates, max_edits=max_edits),
        "major long, minor long, number int",
    )
    return matches.distinct().selectExpr(
        "struct(struct(major, minor) AS document, number) AS place"
    )


def _probe_substrings(max_edits: int) -> list[tuple[str, int, str, str]]:
    """Return the probes for a string of length ``size`` as (candidate length, segment index, start, width).

    The string's own segments come first. At least one unchanged segment has no more edits than segments
    before it, and likewise after it, which limits how far it can have shifted.
    """
    num_segments, probes = max_edits + 1, []
    for length_diff in range(num_segments):
        for segment in range(num_segments):
            segments_after, length = max_edits - segment, f"(size - {length_diff})"
            start, end = (
                f"int({boundary}L * {length} div {num_segments})"
                for boundary in (segment, segment + 1)
            )
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                probes.append(
                    (
                        bool(length_diff or shift),
                        length,
                        segment,
                        f"{start} + {shift}",
                        f"{end} - {start}",
                    )
                )
    return [probe[1:] for probe in sorted(probes, key=lambda probe: probe[0])]


def _keys(text_col: str, parent_key: str, max_edits: int) -> Column:
    """Return the index key for each of the ``_probe_substrings``, scoped to the ``parent_key`` group."""
    key_exprs = (
        f"xxhash64({parent_key}, {length}, {segment}, substring({text_col}, {start} + 1, {width}))"
        for length, segment, start, width in _probe_substrings(max_edits)
    )
    return F.expr(f"array({', '.join(key_exprs)})")


def _compute_blocking_keys(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys on which each ``member`` matches another, either as a probe or as an indexed segment."""
    segments = members.filter("indexed").select(
        "member", F.explode(F.slice("keys", 1, max_edits + 1)).alias("key")
    )
    index = segments.groupBy("key").agg(*named_columns(lowest="min(member)"))
    probes = members.select("member", F.explode("keys").alias("key"))
    # Every member also probes with its own segments, so one representative per key is enough to find them all.
    matches = hot_key_join(probes, index, ["key"], condition="member != lowest")
    matched_members = matches.selectExpr(
        "key", "explode(array(member, lowest)) AS member"
    )
    return matched_members.groupBy("member").agg(
        *named_columns(shared="collect_set(key)")
    )


def _build_index_entries(members: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and ``shared`` key, with that key's substring removed from ``rest``."""
    bounds = ", ".join(
        f"struct({start} AS start, {width} AS width)"
        for _, _, start, width in _probe_substrings(max_edits)
    )
    probes = F.zip_with(
        _keys("rest", "key", max_edits),
        F.expr(f"array({bounds})"),
        lambda key, probe: probe.withField("key", key),
    )
    exploded = members.withColumn("size", F.length("rest")).select(
        "*", F.posexplode(probes).alias("rank", "cut")
    )
    return exploded.filter("array_contains(shared, cut.key)").select(
        "place",
        "line",
        *named_columns(
            key="cut.key",
            indexed=f"indexed AND rank <= {max_edits}",
            rest="left(rest, cut.start) || substring(rest, cut.start + cut.width + 1)",
        ),
    )


def _split_hot_keys(entries: DataFrame, max_edits: int, crowd_lines: int) -> DataFrame:
    """Split the groups of hot keys, such as those produced by templated lines.

    Near duplicates stay within the edit distance after removing their shared segment and the group's
    common prefix and suffix. Repeating the join on the remainder therefore finds all of the group's pairs.
    """
    unsplit_entries = []
    for _ in range(_MAX_HOT_KEY_SPLITS):
        hot_keys = find_hot_keys(entries, crowd_lines)
        if hot_keys.isEmpty():
            break
        affix_lengths = _common_affix_lengths(lookup_join(entries, hot_keys, ["key"]))
        affix_lengths = write_scratch_table(
            affix_lengths.filter(f"shortest - head - tail > {max_edits}")
        )
        unsplit_entries.append(
            lookup_join(entries, affix_lengths, ["key"], "left_anti")
        )
        trimmed = lookup_join(entries, affix_lengths, ["key"]).withColumn(
            "size", F.expr("length(rest) - head - tail")
        )
        trimmed = trimmed.withColumn("rest", F.expr("substring(rest, head + 1, size)"))
        trimmed = trimmed.withColumn("member", F.xxhash64("key", "place", "rest"))
        trimmed = write_scratch_table(
            trimmed.withColumn("keys", _keys("rest", "key", max_edits))
        )
        entries = write_scratch_table(
            _build_index_entries(
                trimmed.join(_compute_blocking_keys(trimmed, max_edits), "member"),
                max_edits,
            ).distinct()
        )
    return reduce(DataFrame.unionByName, unsplit_entries, entries)


def _common_affix_lengths(entries: DataFrame) -> DataFrame:
    """Return the common prefix (``head``), common suffix (``tail``) and ``shortest`` lengths of ``rest`` per key.

    A group's common prefix equals that of its lexicographic minimum and maximum.
    """

    def prefix_length_expr(min_expr: str, max_expr: str) -> str:
        mismatches = f"zip_with(split({min_expr}, ''), split({max_expr}, ''), (a, b) -> NOT a <=> b)"
        return f"int(array_position(array_append({mismatches}, true), true)) - 1"

    return entries.groupBy("key").agg(
        *named_columns(
            shortest="min(length(rest))",
            head=prefix_length_expr("min(rest)", "max(rest)"),
            tail=prefix_length_expr("min(reverse(rest))", "max(reverse(rest))"),
        )
    )


def _verify_candidates(
    batch: pa.RecordBatch, tiles: np.ndarray, max_edits: int
) -> pa.RecordBatch:
    """Return the positions of lines within ``max_edits`` of an earlier line in the same tile.

    Only pairs with at least one indexed line are compared.
    """
    positions = batch.select(["major", "minor", "number"])
    position_keys = np.stack(
        [column.to_numpy() for column in positions.columns], axis=1
    )
    _, first_idx, line_idx = np.unique(
        position_keys, return_index=True, return_inverse=True, axis=0
    )
    texts = [
        text.decode(errors="replace")
        for text in batch["line"].take(first_idx).to_pylist()
    ]
    verifier = EditDistanceVerifier(texts, max_edits)
    is_duplicate = np.zeros(len(first_idx), bool)

    tile_idx = parent_indices(np.diff(tiles))
    is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
    order = np.lexsort((line_idx, ~is_indexed, tile_idx))
    next_idx = np.arange(1, len(batch) + 1)
    line_idx = line_idx[order]
    for left, right in pair_chunks(
        next_idx, np.where(is_indexed[order], tiles[tile_idx + 1] - next_idx, 0)
    ):
        earlier = np.minimum(line_idx[left], line_idx[right])
        later = np.maximum(line_idx[left], line_idx[right])
        needs_check = (earlier < later) & ~is_duplicate[later]
        earlier = earlier[needs_check]
        later = later[needs_check]
        is_duplicate[later[verifier.close(earlier, later)]] = True
    return positions.take(first_idx[is_duplicate])


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(F.split(text_col, "\n"), join_remaining_lines)
