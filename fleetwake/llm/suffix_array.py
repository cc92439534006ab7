"""Suffix arrays built by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successors, about half) are sorted directly. The order of
the remaining L-type suffixes is induced from them in one scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np

from fleetwake.llm.arrays import (
    common_prefix_length,
    zero_pad,
    concat_ranges,
    run_offsets,
)

# Sort key layout, from high to low bits: rank, four data bytes, and a three-bit count of the valid bytes.
_KEY_BYTES = 4
_KEY_BITS = 8 * _KEY_BYTES + 3


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``data`` must be 1 to 2**28 bytes long."""
    runs = run_offsets(data)
    run_values = data[runs[:-1]]
    is_s_type = np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(runs)
    )
    return _induced_sort(
        data, is_s_type, _sort_by_prefix_doubling(data, np.flatnonzero(is_s_type))
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each suffix and the previous one in the suffix array.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the suffixes
    starting at that byte. Only the other, irreducible pairs are compared directly
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size, padded = len(data), zero_pad(data)
    preceding_bytes = np.where(suffixes > 0, data[suffixes - 1].astype(np.int16), -1)
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    previous = suffixes[irreducible]
    current = suffixes[irreducible + 1]
    match_ends = np.arange(size)
    match_ends[current] += common_prefix_length(
        padded, current, padded, previous, size - np.maximum(current, previous)
    )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def _sort_by_prefix_doubling(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their bytes up to the next start, then by prefix doubling."""
    size, num_suffixes = len(data), len(starts)
    words = np.ndarray(size + 1, ">u4", zero_pad(data), strides=1)
    order = np.arange(num_suffixes)
    rank = np.zeros(num_suffixes + 1, np.int64)

    def break_ties(tied_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort each group of tied suffixes by a secondary key, and return the indices that are still tied."""
        suffix_ids = order[tied_indices]
        keys = rank[suffix_ids] << _KEY_BITS | keys
        key_order = np.argsort(keys, kind="stable")
        suffix_ids = suffix_ids[key_order]
        keys = keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied_indices], rank[suffix_ids] = (
            suffix_ids,
            np.maximum.accumulate(tied_indices * is_group_start[:-1]) + 1,
        )
        return tied_indices[~(is_group_start[:-1] & is_group_start[1:])]

    gaps = np.diff(starts, append=np.iinfo(np.int64).max)
    tied_indices, depth = np.arange(num_suffixes), 0
    while len(tied_indices):
        offsets = np.minimum(starts[order[tied_indices]] + depth, size)
        tied_indices = break_ties(
            tied_indices,
            words[offsets].astype(np.int64) << 3
            | np.minimum(size - offsets, _KEY_BYTES),
        )
        depth += _KEY_BYTES
        suffix_ids = order[tied_indices]
        tied_indices = tied_indices[
            np.isin(rank[suffix_ids], rank[suffix_ids[gaps[suffix_ids] >= depth]])
        ]

    tied_indices, step = np.arange(num_suffixes), 1
    while len(tied_indices):
        tied_indices = break_ties(
            tied_indices, rank[np.minimum(order[tied_indices] + step, num_suffixes)]
        )
        step *= 2
    return starts[order]


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at their bucket ends, then induce the L-type suffixes from left to right."""
    bucket_sizes = np.bincount(data, minlength=256)
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bucket_ends - s_counts, s_counts)] = sorted_s_suffixes

    def place_predecessors(starts: np.ndarray) -> None:
        l_suffixes = starts[(starts > 0) & ~is_s_type[starts - 1]] - 1
        counts = np.bincount(data[l_suffixes], minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(data[l_suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    place_predecessors(np.array([len(data)]))
    scan_start = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_start < (scan_end := bucket_heads[byte]):
            place_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
        place_predecessors(suffixes[scan_start : bucket_ends[byte]])
        scan_start = bucket_ends[byte]
    return suffixes
