"""Pure-Python reference implementations of the corpus operators, for inputs small enough to brute-force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return (
        [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randrange(2) :]
    return text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def removed_lines(
    texts: list[str | None], max_edits: int, min_length: int
) -> list[list[int]]:
    """Return each text's indices of lines that are exact or near duplicates of an earlier line in the corpus."""

    def is_near_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return (
            comparable
            and (Counter(a) - Counter(b)).total() <= max_edits
            and edit_distance(a, b) <= max_edits
        )

    seen, removed = set(), []
    for text in texts:
        removed.append([])
        for line_index, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\v\f\r"):
                if line in seen or any(
                    is_near_duplicate(line, other) for other in seen
                ):
                    removed[-1].append(line_index)
                seen.add(line)
    return removed


def contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple[int, list[int], list[str]]:
    """Return the word count, the contaminated word positions and the IDs of the matching benchmark items."""

    def split_words(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_ngrams = set(windows(split_words(item_text), width))
        size = min(width, len(split_words(item_text)))
        for start in range(len(words)):
            if tuple(words[start : start + size]) in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def simhash(text: str | None, width: int = 4) -> int:
    shingles = windows(re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), width)
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for fingerprint in fingerprints:
        neighbors = {
            other
            for other in fingerprints
            if ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
        }
        overlapping = {component for component in components if component & neighbors}
        components = components - overlapping | {
            frozenset({fingerprint}).union(*overlapping)
        }
    return components


def find_repeated_byte_positions(texts: list[bytes], window: int) -> list[list[int]]:
    """Return each text's byte positions covered by a window that occurs more than once in the corpus."""
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    starts = [
        [i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1]
        for text in texts
    ]
    return [
        sorted({pos for start in text_starts for pos in range(start, start + window)})
        for text_starts in starts
    ]


def code_bits(
    training_texts: list[bytes], texts: list[bytes], order: int
) -> list[float]:
    """Return code lengths in bits using static prediction by partial matching (PPM method C with exclusion)."""
    context_counts: dict[bytes, Counter] = defaultdict(Counter)
    for text in training_texts:
        for i, byte in enumerate(text):
            for size in range(min(i, order) + 1):
                context_counts[text[i - size : i]][byte] += 1

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return [
        -sum(
            math.log2(probability(t[max(i - order, 0) : i], byte))
            for i, byte in enumerate(t)
        )
        for t in texts
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sequence lengths after best-fit decreasing bin packing, in ascending order."""
    sequence_lengths: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def token_ids(name: str, text: str | None) -> list[int]:
    """Encode the whole text directly with the underlying tokenizer library."""
    tokenizer = _tokenizer(name)
    if isinstance(tokenizer, Tokenizer):
        return tokenizer.encode(text or "", add_special_tokens=False).ids
    return tokenizer.encode(text or "")


@cache
def _tokenizer(name: str) -> Tokenizer | SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
