"""File operations that the DataFrame API does not provide, implemented with Arrow file systems."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyarrow.fs import FileSelector, FileSystem, FileType

from fleetwake.session import pickle_module_by_value

pickle_module_by_value(__name__)

LISTING_SCHEMA = "rawpath string, is_folder boolean, size bigint, modified bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "rawpath": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_LISTING_BATCH_ROWS = 10_000

BLOCK_SCHEMA = "rawpath string, first_line bigint, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"rawpath": pa.string(), "first_line": pa.int64(), "block": pa.binary()}
)
_BLOCK_BYTES = 2**16
_BATCH_BYTES = 2**20

# Files are written with this prefix and then renamed. A failed task may leave a temporary file behind.
_TEMP_FILE_PREFIX = ".draft-"
_TEMP_FILE_PATTERN = re.compile(rf"{re.escape(_TEMP_FILE_PREFIX)}[0-9a-f]{{32}}")

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Storage:
    """File operations on paths relative to a root folder. ``s3_options`` are passed to Arrow's S3 client."""

    def __init__(
        self, scheme: str, authority: str, path: str, s3_options: Mapping[str, str]
    ) -> None:
        self._uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
        self._bucket_path = authority + path
        self._s3_options = dict(s3_options)

    def names(self, folder: str = "") -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, root = self._connect()
        return sorted(
            info.base_name
            for info in fs.get_file_info(
                FileSelector(root + folder, allow_not_found=True)
            )
        )

    def make_folder(self, folder: str = "") -> None:
        """Create a folder if it does not exist."""
        fs, root = self._connect()
        fs.create_dir(root + folder)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, root = self._connect()
        with fs.open_input_stream(root + path) as stream:
            return stream.read().decode()

    def write_files(self, blocks: Iterable[tuple[str, str]]) -> None:
        """Write each file atomically from ``(path, text)`` blocks. Blocks with the same path must be consecutive."""
        fs, root = self._connect()
        for path, file_blocks in groupby(blocks, key=lambda block: block[0]):
            target = root + path
            temp_path = posixpath.join(
                posixpath.dirname(target), f"{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(target))
            with fs.open_output_stream(temp_path) as stream:
                for _, text in file_blocks:
                    stream.write(
                        gzip.compress(text.encode(), 1)
                        if path.endswith(".gz")
                        else text.encode()
                    )
            fs.move(temp_path, target)

    def move_files(self, moves: Iterable[tuple[str, str]]) -> None:
        """Move files given as ``(source, target)`` pairs, skipping moves completed by an earlier attempt."""
        fs, root = self._connect()
        for move in moves:
            source, target = fs.get_file_info([root + path for path in move])
            if source.type != FileType.NotFound or target.type == FileType.NotFound:
                fs.create_dir(posixpath.dirname(target.path))
                fs.move(source.path, target.path)

    def open_folders(
        self, batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Expand each folder in ``LISTING_SCHEMA`` batches into its entries, passing file rows through."""
        fs, root = self._connect()
        buffer = []
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if not entry["is_folder"]:
                buffer.append(entry)
                continue
            for info in fs.get_file_info(
                FileSelector(root + entry["rawpath"], True, recursive)
            ):
                if not _TEMP_FILE_PATTERN.fullmatch(info.base_name):
                    row = (
                        info.path[len(root) :],
                        not info.is_file,
                        info.size,
                        (info.mtime_ns or 0) // 1000,
                    )
                    buffer.append(dict(zip(_LISTING_ARROW_SCHEMA.names, row)))
                if len(buffer) >= _LISTING_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, _LISTING_ARROW_SCHEMA)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _LISTING_ARROW_SCHEMA)

    def read_files(
        self, batches: Iterator[pa.RecordBatch], whole: bool
    ) -> Iterator[pa.RecordBatch]:
        """Read the file at each ``rawpath`` into ``BLOCK_SCHEMA`` batches, decompressing ``.gz`` files."""
        fs, root = self._connect()
        buffer, buffer_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["rawpath"].to_pylist()
        ):
            with io.BufferedReader(
                fs.open_input_stream(root + path, compression=None)
            ) as raw_stream:
                stream, first_line = (
                    gzip.GzipFile(fileobj=raw_stream)
                    if path.endswith(".gz")
                    else raw_stream
                ), 1
                while (
                    block := stream.read(-1 if whole else _BLOCK_BYTES)
                    + stream.readline()
                ):
                    buffer.append(
                        dict(zip(_BLOCK_ARROW_SCHEMA.names, (path, first_line, block)))
                    )
                    first_line, buffer_bytes = first_line + block.count(
                        b"\n"
                    ), buffer_bytes + len(block)
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_ARROW_SCHEMA)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_ARROW_SCHEMA)

    def _connect(self) -> tuple[FileSystem, str]:
        if self._s3_options:
            fs = pyarrow.fs.S3FileSystem(**self._s3_options)
            root = self._bucket_path
        else:
            fs, root = FileSystem.from_uri(self._uri)
        return fs, f"{root.rstrip('/')}/"
