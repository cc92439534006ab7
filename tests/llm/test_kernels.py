"""Tests comparing the executor-side array kernels with pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.edit_distance import EditDistanceVerifier
from fleetwake.llm.packing import plan_best_fit
from fleetwake.llm.suffix_array import build_lcp_array, build_suffix_array
from fleetwake.llm.tokenizing import Encoder, Vocabulary
from fleetwake.llm.wu_manber import compile_patterns, find_patterns
from tests.llm import plainly

property_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
periods = st.sampled_from([b"\0", b"a", b"b", b"ab", b"\xff", b"cba"])
periodic_byte_runs = st.lists(st.tuples(periods, st.integers(1, 12)), min_size=1)


@property_settings
@given(
    st.one_of(
        st.binary(min_size=1),
        periodic_byte_runs.map(lambda runs: b"".join(part * n for part, n in runs) * 2),
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(data, suffixes).tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 7, 30])
def test_banded_edit_distance_matches_full_matrix(max_edits):
    rng = random.Random(max_edits)
    originals = ["".join(rng.choices("ab\0é😀", k=size)) for size in (1, 3, 8, 70)]
    strings = [
        plainly.add_typos(rng, text, rng.randrange(max_edits + 2)) or "a"
        for text in originals
        for _ in range(14)
    ]
    left, right = np.indices((len(strings), len(strings))).reshape(2, -1)
    expected = [
        plainly.edit_distance(strings[a], strings[b]) <= max_edits
        for a, b in zip(left, right)
    ]
    assert (
        EditDistanceVerifier(strings, max_edits).close(left, right).tolist() == expected
    )


@pytest.mark.parametrize("lengths", [(1, 3), (2, 12), (5, 60), (30, 31), (140, 300)])
def test_wu_manber_finds_every_occurrence(lengths):
    rng = random.Random(lengths[0])
    source = bytes(rng.choices(b"ab\0", k=900))
    spans = [(rng.randrange(600), rng.randint(*lengths)) for _ in range(25)]
    patterns = [source[start : start + size] for start, size in spans]
    text = b"".join(
        bytes(rng.choices(b"abc", k=rng.randrange(90))) + rng.choice(patterns)
        for _ in range(40)
    )
    compiled = compile_patterns(np.frombuffer(source, np.uint8), *np.array(spans).T)
    matches = sorted(zip(*find_patterns(compiled, np.frombuffer(text, np.uint8))))
    assert matches == [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


@property_settings
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=150)
        )
    )
)
def test_packing_plan_matches_sequential_best_fit_decreasing(case):
    capacity, lengths = case
    sequence_lengths = Counter()
    for step in plan_best_fit(Counter(lengths), capacity):
        for rank in range(step.end_rank - step.first_rank):
            sequence_id = step.first_sequence + rank // step.each
            assert (
                sequence_lengths[sequence_id]
                == step.filled + rank % step.each * step.length
            )
            sequence_lengths[sequence_id] += step.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == plainly.best_fit_decreasing(
        lengths, capacity
    )


# Fragments that may affect tokenization across chunks: contractions, combining marks, unusual spaces, special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aZs.,'1é\n\t\r\x1c\x85\xa0́ 　Σİ😀漢",
    " ",
    " ",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|start",
]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_whole_text_encoding(name):
    vocabulary = Vocabulary.load(name)
    rng = random.Random(1)
    use_chunking = vocabulary.drops_white_space or vocabulary.lossless
    assert use_chunking == name.endswith(".json")
    encoder = Encoder(
        vocabulary.library,
        vocabulary.content,
        use_chunking,
        special_strings_as_text=False,
    )
    for batch_size in (3000, 1, 0, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            plainly.token_ids(name, t) for t in texts
        ]
