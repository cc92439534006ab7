"""Load tokenizer files and encode text inside Spark tasks.

Most words in a corpus repeat, so each worker caches their token IDs. If a tokenizer is known never to merge
across the start of a word, texts are split there and only uncached chunks are sent to the tokenizer library.
The IDs are identical to those from encoding the whole text. All other tokenizers receive whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetwake.llm.arrays import SPACE, byte_slices, unflatten_bytes, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Target batch size for encoding. Each call scans the whole chunk cache, so large batches amortize that cost.
ENCODE_BATCH_BYTES = 8 * 2**20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHE_BYTES = 64 * 2**20
_LIBRARY_CALL_BYTES = 2**16
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Normalizer and pre-tokenizer config for lowercase BPE with end-of-word markers, which drops all whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Pre-tokenizer config for byte-level BPE, which is lossless.
_BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and its detected traits."""

    library: str
    content: bytes
    drops_white_space: bool = False
    lossless: bool = False

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file. Relative paths resolve against ``$TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(_LIBRARIES)}, unlike {path!r}"
            )
        content = file.read_bytes()
        traits = (
            _detect_tokenizer_traits(json.loads(content))
            if file.suffix == ".json"
            else {}
        )
        return cls(_LIBRARIES[file.suffix], content, **traits)

    @property
    def version(self) -> str:
        """SHA-256 digest of the file contents and the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def for_tasks(
        self, spark: SparkSession, special_strings_as_text: bool = False
    ) -> Callable[[], Encoder]:
        """Return a getter for the worker's encoder. The file is broadcast, so executors need no local copy."""
        options = (
            self.library,
            self.content,
            self.drops_white_space or self.lossless,
            special_strings_as_text,
        )
        broadcast = spark.sparkContext.broadcast({"options": options})

        def get_encoder() -> Encoder:
            # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(*broadcast.value["options"])
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Encodes texts as token IDs, without BOS/EOS tokens, truncation or padding."""

    def __init__(
        self,
        library: str,
        content: bytes,
        by_chunks: bool,
        special_strings_as_text: bool,
    ) -> None:
        if library == "sentencepiece":
            self._tokenizer = SentencePieceProcessor(model_proto=content)
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_buffer(content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = special_strings_as_text
        self._by_chunks = by_chunks
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat token ID array and offsets (each text's start, then the final end)."""
        if not self._by_chunks:
            ids = self._call_library(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        ids = self._ids.take(cache_indices).take(chunks.indices)
        # Arrow otherwise retains freed buffers, even while this worker is idle and the JVM needs the memory.
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs back to text. Requires a lossless vocabulary."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _remember(self, unique_chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, then return the cache index of every input chunk."""
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_chunks = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        self._ids = pa.concat_arrays([self._ids, self._call_library(new_chunks)])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return cache_indices

    def _call_library(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in byte_slices(texts, _LIBRARY_CALL_BYTES):
            strings = [
                text.decode(errors="replace")
                for text in texts[batch_slice].to_numpy(zero_copy_only=False)
            ]
            if isinstance(self._tokenizer, Tokenizer):
                ids = [
                    encoding.ids
                    for encoding in self._tokenizer.encode_batch_fast(
                        strings, add_special_tokens=False
                    )
                ]
            else:
                ids = self._tokenizer.encode(strings, num_threads=1)
            encoded.append(pa.array(ids, _TOKEN_IDS_TYPE))
        return pa.concat_arrays(encoded)


def _detect_tokenizer_traits(config: dict) -> dict[str, bool]:
    """Detect the two tokenizer families whose output is unchanged by splitting at ``_chunk_offsets``."""
    is_chunk_safe = not config["model"].get("dropout") and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\n\v\f\r.,")
        for token in config["added_tokens"]
    )
    steps = (config["normalizer"], config["pre_tokenizer"])
    word_steps = (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    )
    return {
        "drops_white_space": is_chunk_safe and steps == word_steps,
        "lossless": is_chunk_safe and steps == (None, _BYTE_PRE_TOKENIZER),
    }


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, before a word's leading space, and between a-z and a period or comma."""
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_non_space = (data > SPACE) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & is_non_space[1:]
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
