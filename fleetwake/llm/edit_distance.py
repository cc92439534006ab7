"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003), vectorized over pairs of strings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fleetwake.llm.arrays import common_prefix_length, counts_to_offsets, zero_pad

# The diagonal band must fit in a signed 64-bit word, with one bit reserved for the carry.
MAX_EDITS = 30


class EditDistanceVerifier:
    """Checks whether pairs of non-empty strings are within ``max_edits`` code point edits of each other."""

    def __init__(self, strings: Sequence[str], max_edits: int) -> None:
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self._max_edits = max_edits
        self._lengths = np.array([len(string) for string in strings])
        offsets = counts_to_offsets(self._lengths)[:-1]
        self._parities = np.bitwise_xor.reduceat(
            np.uint32(1) << (code_points & 31), offsets
        )
        self._starts = offsets + max_edits
        self._points = zero_pad(np.pad(code_points, (max_edits, 0)))
        self._mirror_starts = len(code_points) - offsets - self._lengths
        self._mirror = zero_pad(code_points[::-1])

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the index pairs whose strings are within ``max_edits`` edits."""
        # An edit changes the length by at most one, and the parity of at most two characters' counts.
        mask = np.abs(self._lengths[left] - self._lengths[right]) <= self._max_edits
        mask &= (
            np.bitwise_count(self._parities[left] ^ self._parities[right])
            <= 2 * self._max_edits
        )
        left, right = left[mask], right[mask]

        # Stripping the common prefix and suffix does not change the edit distance.
        min_lengths = np.minimum(self._lengths[left], self._lengths[right])
        prefix_len = common_prefix_length(
            self._points,
            self._starts[left],
            self._points,
            self._starts[right],
            min_lengths,
        )
        suffix_len = common_prefix_length(
            self._mirror,
            self._mirror_starts[left],
            self._mirror,
            self._mirror_starts[right],
            min_lengths - prefix_len,
        )
        mask[np.flatnonzero(mask)] = self._within_band(
            self._starts[left] + prefix_len,
            self._starts[right] + prefix_len,
            self._lengths[right] - prefix_len - suffix_len,
            self._lengths[left] - self._lengths[right],
        )
        return mask

    def _within_band(
        self,
        row_start: np.ndarray,
        col_start: np.ndarray,
        num_cols: np.ndarray,
        length_diff: np.ndarray,
    ) -> np.ndarray:
        """Check each pair's distance along the diagonal ending in its last DP cell, stopping early above ``max_edits``.

        ``row_start`` and ``col_start`` are the offsets of the two strings, and ``length_diff`` is the first
        length minus the second. Bit ``b`` represents the cell ``b - max_edits`` rows below the main diagonal.
        ``vp`` and ``vn`` mark vertical deltas of +1 and -1, ``hp`` and ``hn`` the horizontal equivalents,
        and ``d0`` diagonal deltas of zero.
        """
        max_edits = self._max_edits
        band_width = 2 * self._max_edits + 1
        band_mask = 2**band_width - 1
        upper_mask = 2**max_edits - 1
        distance = np.abs(length_diff)
        active = np.flatnonzero(num_cols > 0)
        vp = np.full(len(active), band_mask - upper_mask)
        vn = np.full(len(active), upper_mask)
        step = 0
        while len(active):
            char, band_start = (
                self._points[col_start[active] + step],
                row_start[active] + step - max_edits,
            )
            matches = sum(
                (self._points[band_start + bit] == char).astype(np.int64) << bit
                for bit in range(band_width)
            )
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = (hn | ~(d0 >> 1 | hp)) & band_mask
            vn = d0 >> 1 & hp
            distance[active] += 1 - (d0 >> (max_edits + length_diff[active]) & 1)
            step += 1
            still_active = (distance[active] <= max_edits) & (num_cols[active] > step)
            active = active[still_active]
            vp = vp[still_active]
            vn = vn[still_active]
        return distance <= max_edits
