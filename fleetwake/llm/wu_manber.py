"""Wu-Manber multi-pattern search over bytes, vectorized across many cursors.

A window the length of the shortest pattern slides over the text. Its suffix block determines how far
it can shift without missing a match. When the shift is zero, the hashes of the suffix block and the
window's prefix select a bucket of candidate patterns, which are verified by direct comparison.
"""

from __future__ import annotations

import numpy as np

from fleetwake.llm.arrays import (
    HASH_MULTIPLIER,
    common_prefix_length,
    zero_pad,
    pair_chunks,
)

# Length class boundaries. Each class has its own tables, so a few short patterns do not limit every shift.
_LENGTH_CLASSES = (8, 24)

_MAX_WINDOW = 128
_MAX_TABLE_BITS = 24
_BYTES_PER_CURSOR = 512


def compile_patterns(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> dict:
    """Build search tables for the given non-empty slices of ``data``, as plain values that can be broadcast."""
    data, classes = zero_pad(data), np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    tables = [
        _tables(data, starts, lengths, np.flatnonzero(classes == class_id))
        for class_id in np.unique(classes)
    ]
    return {"data": data, "starts": starts, "lengths": lengths, "tables": tables}


def find_patterns(patterns: dict, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and pattern index of every match, sorted by offset."""
    size, text = len(text), zero_pad(text)
    matches = [np.empty((2, 0), np.int64)]
    for table in patterns["tables"]:
        candidates = _stops(table, text, size)
        keys = _bucket_keys(table, text, candidates)
        bucket_starts = np.searchsorted(table["keys"], keys)
        for candidate_idx, entry_idx in pair_chunks(
            bucket_starts, np.searchsorted(table["keys"], keys, "right") - bucket_starts
        ):
            offsets = candidates[candidate_idx]
            pattern_ids = table["patterns"][entry_idx]
            starts = patterns["starts"][pattern_ids]
            lengths = patterns["lengths"][pattern_ids]
            is_match = (
                common_prefix_length(
                    text,
                    offsets,
                    patterns["data"],
                    starts,
                    np.minimum(lengths, size - offsets),
                )
                == lengths
            )
            matches.append(np.stack([offsets[is_match], pattern_ids[is_match]]))
    match_offsets, pattern_ids = np.concatenate(matches, axis=1)
    order = np.argsort(match_offsets)
    return match_offsets[order], pattern_ids[order]


def _tables(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pattern_ids: np.ndarray
) -> dict:
    """Build the shift table and hash buckets for one pattern length class."""
    starts = starts[pattern_ids]
    window = min(int(lengths[pattern_ids].min()), _MAX_WINDOW)
    block = min(8, (window + 1) // 2)
    bits = min(
        _MAX_TABLE_BITS, min(len(data), len(pattern_ids) * window).bit_length() + 4
    )
    table = {"window": window, "block": block, "bits": bits}
    shifts = np.full(2**bits, window - block + 1, np.uint8)
    for offset in range(window - block + 1):
        shifts[_block_hash(data, starts + offset, block, bits)] = (
            window - block - offset
        )
    keys = _bucket_keys(table, data, starts)
    order = np.argsort(keys)
    return table | {
        "shifts": shifts,
        "keys": keys[order],
        "patterns": pattern_ids[order],
    }


def _stops(table: dict, text: np.ndarray, size: int) -> np.ndarray:
    """Return candidate match offsets: the starts of windows with a shift of zero."""
    window, block = table["window"], table["block"]
    cursors = np.arange(0, size - window + 1, _BYTES_PER_CURSOR)
    limits = np.minimum(cursors + _BYTES_PER_CURSOR, size - window + 1)
    candidates = [cursors[:0]]
    while len(cursors):
        shift = table["shifts"][
            _block_hash(text, cursors + (window - block), block, table["bits"])
        ]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidates)


def _bucket_keys(table: dict, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    window, block = table["window"], table["block"]
    suffix_hash = _block_hash(data, starts + (window - block), block, table["bits"])
    return suffix_hash << 32 | _block_hash(data, starts, min(8, window), 32)


def _block_hash(
    data: np.ndarray, offsets: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Hash the ``width`` bytes (at most 8) at each offset to a value of ``bits`` bits."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return (
        (uint64_view[offsets] & (2 ** (8 * width) - 1)) * np.uint64(HASH_MULTIPLIER)
        >> (64 - bits)
    ).view(np.int64)
