"""Tests for best-fit sequence packing."""

from __future__ import annotations

import struct
import zlib

import pytest

from fleetwake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from fleetwake.llm.queries import DOCUMENT_TOKENIZER, packed_documents
from fleetwake.llm.tokenizing import Vocabulary
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame


def reference_chunks(records, capacity):
    for doc_id, text in records:
        ids = [*plainly.token_ids(DOCUMENT_TOKENIZER, text), 0]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence is contiguous from offset 0."""
    sequence_lengths = {}
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    return sorted(sequence_lengths.values())


def test_query_matches_sequential_best_fit_decreasing(spark, corpus_dir, corpus_texts):
    pieces = packed_documents(spark, corpus_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_chunks(corpus_texts.items(), 2048)
    ]
    assert sorted(tuple(row)[:5] for row in pieces) == expected
    assert get_sequence_lengths(pieces) == plainly.best_fit_decreasing(
        [row.length for row in pieces], 2048
    )


def test_edge_case_rows_round_trip_through_packed_sequences(shuffling_spark):
    records = [
        *EDGE_CASE_RECORDS,
        *((i, generate_text(i % 40, i % 40)) for i in range(200)),
        (200, "a " * 127),
        (201, "a " * 128),
    ]
    source_df = with_clashing_columns(documents(shuffling_spark, records))
    packed_df = pack_pieces(
        split_into_pieces(source_df, Vocabulary.load(DOCUMENT_TOKENIZER), 128), 128
    )
    pieces = packed_df.collect()
    assert get_sequence_lengths(pieces) == plainly.best_fit_decreasing(
        [row.length for row in pieces], 128
    )

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (
            *tuple(row)[:4],
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    ]
    assert sorted(unpacked, key=str) == sorted(reference_chunks(records, 128), key=str)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), Vocabulary.load(DOCUMENT_TOKENIZER))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            frame(
                spark, [(1, 0, length)], "doc_id bigint, piece bigint, length bigint"
            ),
            capacity=8,
        )
