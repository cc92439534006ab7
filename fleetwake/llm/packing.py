"""Packs documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

A piece's placement depends only on its length and its rank among pieces of that length. Placements are
therefore planned from the length histogram, whose size is bounded by the capacity, and Spark ranks the
pieces and joins them to the plan. The result matches a single pass over the whole corpus, so no capacity
is wasted at partition boundaries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.llm.arrays import (
    byte_slices,
    unflatten_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from fleetwake.llm.rows import unnest_columns, encode_utf8, nest_columns
from fleetwake.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assigns a rank range of equal-length pieces to consecutive, equally filled sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    filled: int


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. ``start`` is the piece's token offset in the
    document, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.

    A null or empty text produces only ``end_id``. Every row gets its own pieces, including duplicates and
    rows with a null id. Empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = vocabulary.for_tasks(documents.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[block]
            for input_batch in batches
            for block in byte_slices(input_batch["text"], ENCODE_BATCH_BYTES)
        ):
            ids, offsets = get_encoder().encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": unflatten_bytes(
                        terminated_ids.view(np.uint8),
                        4 * counts_to_offsets(piece_lengths),
                    ).cast(batch["text"].type),
                }
            )

    return documents.select(
        *named_columns(doc_id="bigint(doc_id)", text=encode_utf8("text"))
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id``, consecutive from 0, and ``offset``, the piece's position in that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. The input is materialized once,
    so drop unneeded columns first. Pieces of equal length are assigned in an order determined by a hash of
    ``doc_id`` and ``piece``; duplicates still get separate positions. Empty input gives empty output.
    Other columns are preserved unless they share a name with an output column.
    """
    spark = pieces.sparkSession
    materialized = write_scratch_table(
        nest_columns(pieces).select(
            "row",
            *named_columns(
                length="bigint(row.length)", draw="xxhash64(row.doc_id, row.piece)"
            ),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    def create_df(rows: list[tuple], *columns: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                list(np.array(rows, np.int64).reshape(-1, len(columns)).T),
                list(columns),
            )
        )

    # Salt the n pieces of each length into sqrt(n) slices, so both ranking windows have about sqrt(n) rows per partition.
    slice_counts = create_df(
        [(length, math.isqrt(count)) for length, count in histogram.items()],
        "length",
        "slices",
    )
    ranked = _rank_by_length(
        lookup_join(materialized, slice_counts, ["length"]).withColumn(
            "slice", F.pmod("draw", "slices")
        )
    )
    plan = create_df(plan_best_fit(histogram, capacity), *Placement._fields)
    assigned = lookup_join(
        ranked, plan, ["length"], condition="first_rank <= rank AND rank < end_rank"
    )
    return unnest_columns(
        assigned,
        sequence_id="first_sequence + (rank - first_rank) div each",
        offset="filled + (rank - first_rank) % each * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated binary ``ids`` and constituent ``pieces``."""
    return packed.groupBy("sequence_id").agg(
        *named_columns(
            length="sum(length)",
            pieces="array_sort(collect_list(struct(offset, length, doc_id, piece)))",
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit decreasing placements from a histogram of piece lengths.

    The best-fit sequence remains the best fit until the length no longer fits, so a whole run of equally
    filled sequences is assigned in one step. Each length splits at most two runs, and a run holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. This bounds the plan size regardless of the number of pieces.
    """
    open_sequences = _OpenSequences(capacity)
    plan = []
    open_sequences.add(capacity, 0, sum(histogram.values()))
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_available = open_sequences.take_tightest(
                length
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_available, (count - rank) // per_sequence)
            plan.append(
                Placement(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.add(
                free_space, first_sequence + num_used, num_available - num_used
            )
            open_sequences.add(
                free_space - per_sequence * length, first_sequence, num_used
            )
            rank += num_used * per_sequence
    return plan


class _OpenSequences:
    """Runs of sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            self._runs[free_space].append((first_sequence, count))
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int]:
        """Pop a run with the least free space that fits ``length``, returning (free space, first sequence, count)."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        first_sequence, count = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, first_sequence, count

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _rank_by_length(salted: DataFrame) -> DataFrame:
    """Add ``rank``, consecutive from 0 within each length, without shuffling all pieces of a length to one task."""
    slice_sizes = salted.groupBy("length", "slice").count()
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    with_offsets = salted.join(
        slice_sizes.select("length", "slice", slice_offset.alias("before")),
        ["length", "slice"],
    )
    return with_offsets.withColumn("rank", F.col("before") + rank_in_slice)
