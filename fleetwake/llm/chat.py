"""Format conversations for training as prefix trees, in which shared leading turns are stored once.

Sorting conversations by their turns gives a depth-first traversal of the global prefix tree. The sorted
rows are range-partitioned, and each task splits its range into trees of bounded size. A system prompt
shared by a third of all conversations is therefore repeated once per tree and causes no task skew.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetwake.functions.columns import named_columns
from fleetwake.llm.tokenizing import Encoder, Vocabulary
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table

# A (role, text) pair.
Turn = tuple[str, str]

_INTERVAL = [("start", pa.int32()), ("end", pa.int32())]
_NODE = pa.struct(
    [
        *_INTERVAL,
        ("parent", pa.int32()),
        ("ancestors", pa.list_(pa.struct(_INTERVAL))),
        ("uses", pa.int32()),
    ]
)
_MEMBER = pa.struct(
    {"conv_id": pa.int64(), "part": pa.int64(), "whole": pa.bool_(), "node": pa.int32()}
)
_TREE_SCHEMA = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE),
        "conversations": pa.list_(_MEMBER),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "n_tokens": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``divider``, text and ``closing``. Each marker is a tag in angle brackets.

    Roles and texts are escaped by doubling backslashes and inserting one after the ``<`` of any marker.
    Content therefore cannot be mistaken for a marker, and the escaping is always reversible.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if len(set(self._markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self._markers
        ):
            raise ValueError(
                "the markers must be three different tags such as <turn>, without backslashes"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, content: str) -> str:
        """Escape backslashes and template markers in ``content``."""
        content = content.replace("\\", "\\\\")
        for marker in self._markers:
            content = content.replace(marker, f"<\\{marker[1:]}")
        return content

    def unescape(self, escaped: str) -> str:
        """Restore the original content from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", escaped)

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Render a turn as its prefix, escaped text and suffix."""
        role, text = turn
        return (
            f"{self.opening}{self.escape(role)}{self.divider}",
            self.escape(text),
            self.closing,
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns."""
        turns = (
            turn.removeprefix(self.opening).split(self.divider)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def build_prefix_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    max_turns: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``input_ids`` holds the tree's turns in depth-first order. ``position_ids`` count from the root, so each
    token has the same position as in its standalone conversation. ``loss_mask`` marks the texts of the
    ``loss_roles``. Each entry in ``nodes`` is a turn: its tokens from ``start`` to ``end`` attend to one
    another causally and to the intervals in ``ancestors``, and ``uses`` counts the conversations that
    share it, for loss weighting. ``conversations`` records the last node of each conversation.

    A tree has at most ``max_conversations`` conversations and ``max_tokens`` tokens, unless a single
    conversation is longer: text is never truncated. A conversation starts a new, independent ``part`` at
    each multiple of ``max_turns`` in its turn numbers, so a very long one is spread over many tasks.
    ``whole`` marks the conversations that have a non-null id and only part 0.

    A null role or text is treated as empty. Rows are ordered by turn (nulls first), then by role and text,
    and duplicate rows are kept as additional turns. All rows with a null id form one conversation. Empty
    input produces no trees, and other columns are ignored.
    """
    if not vocabulary.lossless:
        raise ValueError(
            "conversations need a tokenizer that keeps every character, such as byte-level BPE"
        )
    get_encoder = vocabulary.for_tasks(turns.sparkSession, special_strings_as_text=True)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree(loss_roles)
        for member, conv_turns, tokens in _tokenize_conversations(
            batches, template, get_encoder()
        ):
            prefix_length = tree.shared_turns(conv_turns)
            num_new_tokens = sum(
                len(ids) for turn in tokens[prefix_length:] for ids in turn
            )
            is_full = len(tree.members) >= max_conversations or (
                num_new_tokens and tree.size + num_new_tokens > max_tokens
            )
            if tree.members and (is_full or not prefix_length):
                yield tree.row()
                tree = _PrefixTree(loss_roles)
            tree.add(member, conv_turns, tokens)
        if tree.members:
            yield tree.row()

    sort_keys = ["path", "conv_id", "part"]
    ordered = (
        _group_conversations(turns, max_turns)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return _map_to_rows(ordered.drop("path"), build_trees, _TREE_SCHEMA)


def decode_conversations(
    trees: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation from ``build_prefix_trees`` as the model sees it, following its attention intervals.

    Returns ``conv_id``, ``part``, ``whole``, ``n_tokens``, the ``formatted`` text, the ``turns`` parsed
    from it, and ``loss_text``, the unescaped text selected by the loss mask.
    """
    get_encoder = vocabulary.for_tasks(trees.sparkSession, special_strings_as_text=True)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            ids = tree["input_ids"].values.to_numpy()
            mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
            for member in tree["conversations"].as_py():
                last_node = tree["nodes"][member["node"]].as_py()
                token_idx = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in [*last_node["ancestors"], last_node]
                    ]
                )
                formatted = get_encoder().decode(ids[token_idx])
                yield {
                    "conv_id": member["conv_id"],
                    "part": member["part"],
                    "whole": member["whole"],
                    "n_tokens": len(token_idx),
                    "formatted": formatted,
                    "turns": template.parse(formatted),
                    "loss_text": template.unescape(
                        get_encoder().decode(ids[token_idx[mask[token_idx]]])
                    ),
                }

    return _map_to_rows(
        trees.select("input_ids", "loss_mask", "nodes", "conversations"),
        decode,
        _DECODED_SCHEMA,
    )


def digest_conversations(decoded: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text of each conversation from ``decode_conversations``.

    A turn is serialized as its role and its text, each followed by a newline. ``whole`` conversations are
    hashed before the shuffle, so their text is not shuffled. Hashing is sequential, so the parts of any
    other conversation are streamed through a single task, one at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = Counter()
            for part in conv_parts:
                turns_hash.update(part["spoken"].encode())
                loss_hash.update(part["loss_text"].encode())
                counts.update(part["counts"])
            digests = part["digests"] or {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **digests, **counts}

    serialized_turns = (
        r"array_join(transform(turns, own -> own.role || '\n' || own.text || '\n'), '')"
    )
    size_cols = named_columns(
        n_turns="size(turns)",
        loss_chars="length(loss_text)",
        formatted_chars="length(formatted)",
    )
    payload_cols = named_columns(
        counts=F.struct(*size_cols, "n_tokens"),
        digests="if(whole, struct(sha2(spoken, 256) AS turns_sha256, sha2(loss_text, 256) AS loss_sha256), NULL)",
        spoken="if(whole, '', spoken)",
        loss_text="if(whole, '', loss_text)",
    )
    parts = decoded.withColumn("spoken", F.expr(serialized_turns)).select(
        "conv_id", "part", *payload_cols
    )
    return _map_to_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        compute_digests,
        _DIGEST_SCHEMA,
    )


def _group_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per conversation part, with its sorted ``turns`` and their hashes as its ``path`` from the root."""
    content = "struct(coalesce(string(role), '') AS role, coalesce(string(text), '') AS text) AS content"
    group_keys = named_columns(
        conv_id="bigint(conv_id)", part=f"coalesce(turn div {max_turns}, 0)"
    )
    grouped = turns.groupBy(*group_keys).agg(
        *named_columns(
            turns=f"sort_array(collect_list(struct(turn, {content}))).content"
        )
    )
    multipart_ids = (
        turns.select(*group_keys)
        .where("part != 0")
        .selectExpr("conv_id", "true AS divided")
        .distinct()
    )
    derived_cols = named_columns(
        whole="conv_id IS NOT NULL AND divided IS NULL",
        path="transform(turns, own -> xxhash64(own))",
    )
    flagged = lookup_join(
        grouped, write_scratch_table(multipart_ids), ["conv_id"], "left"
    )
    return flagged.select(*grouped.columns, *derived_cols)


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, encoder: Encoder
) -> Iterator[tuple[dict, list[Turn], list[tuple[np.ndarray, ...]]]]:
    """Yield each conversation with its token ids per turn. Text and markers are encoded separately to align the loss mask."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch[start : start + _ROWS_PER_BATCH]
            paths = [
                [(turn["role"], turn["text"]) for turn in conv_turns]
                for conv_turns in rows["turns"].to_pylist()
            ]
            distinct_turns = list({turn for path in paths for turn in path})
            segments = pa.array(
                [
                    segment.encode()
                    for turn in distinct_turns
                    for segment in template.render(turn)
                ],
                pa.large_binary(),
            )
            ids, offsets = encoder.encode(segments)
            tokens_by_turn = dict(
                zip(
                    distinct_turns,
                    batched(np.split(ids.astype(np.int32), offsets[1:-1]), 3),
                )
            )
            for member, path in zip(
                rows.select(["conv_id", "part", "whole"]).to_pylist(), paths
            ):
                yield member, path, [tokens_by_turn[turn] for turn in path]


class _PrefixTree:
    """A prefix tree built from conversations in sorted order, so inserts only branch from the most recent path."""

    def __init__(self, loss_roles: Sequence[str]) -> None:
        self.size, self.members = 0, []
        self._loss_roles = loss_roles
        self._path: list[tuple[Turn, int]] = []
        self._nodes = []
        self._ids = []
        self._positions = []
        self._mask = []

    def shared_turns(self, turns: list[Turn]) -> int:
        return sum(
            takewhile(
                bool,
                (turn == path_turn for turn, (path_turn, _) in zip(turns, self._path)),
            )
        )

    def add(
        self, member: dict, turns: list[Turn], tokens: list[tuple[np.ndarray, ...]]
    ) -> None:
        prefix_length = self.shared_turns(turns)
        del self._path[prefix_length:]
        for turn, segments in zip(turns[prefix_length:], tokens[prefix_length:]):
            self._extend_path(turn, segments)
        for _, node_idx in self._path:
            self._nodes[node_idx]["uses"] += 1
        self.members.append(member | {"node": self._path[-1][1]})

    def row(self) -> dict:
        return {
            "input_ids": np.concatenate(self._ids),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate(self._mask),
            "nodes": self._nodes,
            "conversations": self.members,
        }

    def _extend_path(self, turn: Turn, segments: tuple[np.ndarray, ...]) -> None:
        parent = self._path[-1][1] if self._path else None
        ancestors = (
            [] if parent is None else self._intervals_through(self._nodes[parent])
        )
        position = sum(end - start for start, end in ancestors)
        sizes = [len(segment) for segment in segments]
        self._ids.extend(segments)
        self._positions.append(
            np.arange(position, position + sum(sizes), dtype=np.int32)
        )
        self._mask.append(np.repeat([False, turn[0] in self._loss_roles, False], sizes))
        self._path.append((turn, len(self._nodes)))
        start, self.size = self.size, self.size + sum(sizes)
        self._nodes.append(
            {
                "start": start,
                "end": self.size,
                "parent": parent,
                "ancestors": ancestors,
                "uses": 0,
            }
        )

    @staticmethod
    def _intervals_through(node: dict) -> list[tuple[int, int]]:
        """Return the token intervals of a node and its ancestors, with adjacent intervals merged."""
        intervals = node["ancestors"]
        if intervals and intervals[-1][1] == node["start"]:
            return [*intervals[:-1], (intervals[-1][0], node["end"])]
        return [*intervals, (node["start"], node["end"])]


def _map_to_rows(
    source: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(generate_rows(batches), _ROWS_PER_BATCH)
        )

    return source.mapInArrow(map_batches, from_arrow_schema(schema))
