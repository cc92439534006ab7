"""NumPy helpers for the code that runs inside tasks, on Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_BYTES = 2**20
SPACE = ord(" ")

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_PAIR_CHUNK_SIZE = 2**18
_COMPARE_BLOCK_SIZE = 32


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the offset of each value followed by that of the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive ranges of these lengths begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items that together span at most ``limit``. A larger item is a slice of its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_slices(values: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """``bounded_slices`` of byte strings."""
    return bounded_slices(flatten_bytes(values)[1], limit)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each ``i`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each number that ``ranges`` gives, the index of its range."""
    return np.repeat(np.arange(len(counts)), counts)


def pair_chunks(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``owners`` and ``ranges`` side by side, a bounded number at a time."""
    for part in bounded_slices(counts_to_offsets(counts), _PAIR_CHUNK_SIZE):
        yield parent_indices(counts[part]) + part.start, concat_ranges(
            starts[part], counts[part]
        )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last ends."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """``count`` lists, each of the values that it owns. Owners must ascend."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(count + 1)).astype(np.int32), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def zero_pad(values: np.ndarray) -> np.ndarray:
    """The values followed by enough zeros to read a block from any of them."""
    return np.pad(values, (0, _COMPARE_BLOCK_SIZE))


def common_prefix_length(
    left: np.ndarray,
    left_at: np.ndarray,
    right: np.ndarray,
    right_at: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """For pairs of places in two ``padded`` arrays, how many values agree from there on, up to ``limit``."""
    left = sliding_window_view(left, _COMPARE_BLOCK_SIZE)
    right = sliding_window_view(right, _COMPARE_BLOCK_SIZE)
    length = np.zeros(len(limit), np.int64)
    for first in range(0, len(limit), _PAIR_CHUNK_SIZE):
        pending = np.arange(first, min(first + _PAIR_CHUNK_SIZE, len(limit)))
        depth = 0
        while len(pending):
            differs = left[left_at[pending] + depth] != right[right_at[pending] + depth]
            agreed = differs.argmax(axis=1)
            whole = (agreed == 0) & ~differs[:, 0]
            length[pending] = depth + np.where(whole, _COMPARE_BLOCK_SIZE, agreed)
            depth += _COMPARE_BLOCK_SIZE
            pending = pending[whole & (limit[pending] > depth)]
    return np.minimum(length, limit)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A table for ``Words.of`` that lowers A-Z and ends words at these bytes."""
    blanks = bytes(separators)
    blanked = bytes.maketrans(blanks, b" " * len(blanks))
    return bytes.maketrans(
        string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
    ).translate(blanked)


@dataclass(frozen=True)
class Words:
    """The words of several texts in a row, with one space before, between and after them."""

    data: np.ndarray
    spaces: np.ndarray
    """Word ``i`` lies between the spaces ``i`` and ``i + 1``."""
    firsts: np.ndarray
    """Text ``t`` has the words from ``firsts[t]`` up to ``firsts[t + 1]``."""

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> Words:
        """Split texts by a ``word_table``."""
        data, offsets = flatten_bytes(texts)
        spaced = np.insert(
            np.frombuffer(data.tobytes().translate(table), np.uint8), offsets, SPACE
        )
        solid = spaced != SPACE
        before_solid = np.append(solid[1:], True)
        joined = spaced[solid | before_solid]
        firsts = np.searchsorted(
            np.flatnonzero(before_solid & ~solid), offsets + np.arange(len(offsets))
        )
        return cls(joined, np.flatnonzero(joined == SPACE), firsts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and end of all runs of ``width`` words. A shorter text with words is one run."""
        sizes = np.diff(self.firsts)
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        text = parent_indices(counts)
        first = concat_ranges(self.firsts[:-1], counts)
        return text, first, first + np.minimum(sizes, width)[text]
