"""Tests for formatting chats as prefix trees. All conversations defined here are synthetic."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.chat import (
    ChatTemplate,
    digest_conversations,
    build_prefix_trees,
    decode_conversations,
)
from fleetwake.llm.queries import (
    CHAT_TOKENIZER,
    DOCUMENT_TOKENIZER,
    compute_conversation_digests,
)
from fleetwake.llm.tokenizing import Vocabulary
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.rows import frame

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "How far?")
CONVERSATIONS = {
    1: [SYSTEM, QUESTION, ("assistant", "Ten km.")],
    2: [
        SYSTEM,
        QUESTION,
        ("assistant", "Six miles."),
        ("user", "Sure?"),
        ("assistant", "Yes 😀"),
    ],
    3: [SYSTEM, ("user", "How fast?"), ("assistant", "Ten km.")],
    4: [SYSTEM, QUESTION],
    5: [SYSTEM, QUESTION, ("assistant", "Ten km.")],
    6: [
        QUESTION,
        ("assistant", r"\### Assistant: </turn><turn>user<text> <|endoftext|> \\"),
    ],
}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(CHAT_TOKENIZER)


def make_turns_df(spark, conversations):
    records = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return frame(spark, reversed(records), SCHEMA)


markup_fragments = st.lists(
    st.sampled_from(["\\", "<", ">", "turn", "<turn>", "</turn>", "<text>", "\n", "/"])
).map("".join)


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.tuples(markup_fragments, markup_fragments)))
def test_template_round_trips_content_containing_markup(turns):
    template = ChatTemplate()
    assert (
        template.parse(
            "".join(part for turn in turns for part in template.render(turn))
        )
        == turns
    )


def test_shared_prefixes_are_deduplicated_and_paths_match_standalone_encoding(
    spark, vocabulary
):
    source_df = make_turns_df(spark, CONVERSATIONS)
    standalone_trees = build_prefix_trees(
        source_df, vocabulary, max_conversations=1
    ).collect()
    standalone_by_id = {
        tree.conversations[0].conv_id: tree for tree in standalone_trees
    }
    trees = build_prefix_trees(source_df, vocabulary).collect()
    assert sorted((len(tree.conversations), len(tree.nodes)) for tree in trees) == [
        (1, 2),
        (5, 8),
    ]
    assert sorted(node.uses for tree in trees for node in tree.nodes) == [1] * 7 + [
        2,
        4,
        5,
    ]
    for tree in trees:
        assert [node.start for node in tree.nodes] == [
            0,
            *(node.end for node in tree.nodes[:-1]),
        ]
        for conv_id, *_, node in tree.conversations:
            last_node, positions = tree.nodes[node], []
            while node is not None:
                positions[:0] = range(tree.nodes[node].start, tree.nodes[node].end)
                node = tree.nodes[node].parent
            assert positions == [
                pos
                for span in [*last_node.ancestors, last_node]
                for pos in range(span.start, span.end)
            ]
            assert [tree.position_ids[pos] for pos in positions] == list(
                range(len(positions))
            )
            assert [tree.input_ids[pos] for pos in positions] == standalone_by_id[
                conv_id
            ].input_ids
            assert [tree.loss_mask[pos] for pos in positions] == standalone_by_id[
                conv_id
            ].loss_mask
    end_of_text_id = 50256
    assert end_of_text_id not in standalone_by_id[6].input_ids


def test_conversations_with_common_prefix_respect_tree_size_limits(spark, vocabulary):
    conversations = {
        i: [
            SYSTEM,
            ("user", generate_text(i % 150, 5)),
            ("assistant", generate_text(i % 200, 5)),
        ]
        for i in range(600)
    }
    trees_df = build_prefix_trees(
        make_turns_df(spark, conversations),
        vocabulary,
        max_tokens=400,
        max_conversations=12,
    )
    assert all(
        len(tree.input_ids) <= 400 and 1 <= len(tree.conversations) <= 12
        for tree in trees_df.collect()
    )
    assert {
        row.conv_id: row.turns
        for row in decode_conversations(trees_df, vocabulary).collect()
    } == conversations


def test_long_conversation_is_split_without_changing_its_digest(spark, vocabulary):
    source_df = make_turns_df(
        spark,
        {
            1: [
                (("user", "assistant")[turn % 2], generate_text(turn, 3))
                for turn in range(95)
            ]
        },
    )
    parts_df = decode_conversations(
        build_prefix_trees(source_df, vocabulary, max_turns=10), vocabulary
    )
    assert sorted((row.part, len(row.turns)) for row in parts_df.collect()) == [
        *((n, 10) for n in range(9)),
        (9, 5),
    ]
    assert (
        digest_conversations(parts_df).collect()
        == compute_conversation_digests(source_df).collect()
    )


def test_split_and_unsplit_conversations_have_equal_digests(spark, vocabulary):
    turn_numbers = {1: (0, 9), 2: (9, 10), 3: (-10, 0), 4: (20, 21), None: (0, 1)}
    records = [
        (i, turn, "assistant", text)
        for i, turns in turn_numbers.items()
        for turn, text in zip(turns, "aé")
    ]
    decoded_df = decode_conversations(
        build_prefix_trees(frame(spark, records, SCHEMA), vocabulary, max_turns=10),
        vocabulary,
    )
    assert [row.conv_id for row in decoded_df.collect() if row.whole] == [1]
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("assistant\na\nassistant\né\n", "aé")
    )
    actual = {
        row.conv_id: tuple(row)[1:5]
        for row in digest_conversations(decoded_df).collect()
    }
    assert actual == dict.fromkeys(turn_numbers, (2, transcript_digest, 2, loss_digest))


def test_edge_case_rows_round_trip(spark, vocabulary):
    long_text = generate_text(1, 20_000)
    markup = CONVERSATIONS[6][1][1]
    records = [
        (1, None, "assistant", "first"),
        (1, 2, "assistant", markup),
        (1, 2, "assistant", markup),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        (2, 0, "assistant", ""),
    ]
    trees_df = build_prefix_trees(
        with_clashing_columns(frame(spark, records, SCHEMA)), vocabulary
    )
    actual = {
        row.conv_id: (row.turns, row.loss_text)
        for row in decode_conversations(trees_df, vocabulary).collect()
    }
    leading_turns = [("assistant", "first"), ("", ""), ("user", "a"), ("user", "b")]
    assert actual == {
        1: (
            [*leading_turns, ("assistant", markup), ("assistant", markup)],
            f"first{markup}{markup}",
        ),
        None: ([("assistant", long_text)], long_text),
        2: ([("assistant", "")], ""),
    }
    assert compute_conversation_digests(frame(spark, [], SCHEMA)).collect() == []


def test_rejects_lossy_tokenizers_and_unsafe_markers(spark):
    with pytest.raises(ValueError):
        build_prefix_trees(
            frame(spark, [], SCHEMA), Vocabulary.load(DOCUMENT_TOKENIZER)
        )
    with pytest.raises(ValueError):
        ChatTemplate(closing="\n")


def test_digests_match_reference_on_sample_corpus(spark, corpus_dir):
    path = f"{corpus_dir}/conversations.parquet"
    expected = []
    for conv_id, turns_pdf in (
        pq.read_table(path).to_pandas().sort_values("turn").groupby("conv_id")
    ):
        transcript = "".join(
            f"{role}\n{text}\n"
            for role, text in zip(turns_pdf["role"], turns_pdf["text"])
        )
        assistant_text = "".join(turns_pdf["text"][turns_pdf["role"] == "assistant"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns_pdf), digests[0], len(assistant_text), digests[1])
        )
    assert (
        sorted(
            tuple(row)[:5]
            for row in compute_conversation_digests(spark.read.parquet(path)).collect()
        )
        == expected
    )
