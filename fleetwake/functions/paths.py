"""Path expressions for the upload layout ``ingest/<vehicle>/<name>.gz``. Paths are relative to the upload root."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column

INGEST_DIR = "ingest"
ARCHIVE_DIR = "digested"
TRACE_SUFFIX = ".gz"

# Prepended to path segments that are empty, "." or "..". It encodes NUL, which no real path contains.
_SEGMENT_ESCAPE_PREFIX = "%00"
_ESCAPES = (("%", "%25"), (r"(?<![^/])(?=\.{0,2}(?:/|\z))", _SEGMENT_ESCAPE_PREFIX))


def is_upload(path: ColumnOrName) -> Column:
    """Check whether a path is a gzip file at any depth under the ingest directory."""
    path = as_column(path)
    return path.startswith(f"{INGEST_DIR}/") & path.endswith(TRACE_SUFFIX)


def is_trace_file(path: ColumnOrName) -> Column:
    """Check whether a path is a gzip file directly under a vehicle directory. Only these are ingested."""
    return as_column(path).rlike(
        rf"\A{INGEST_DIR}/[^/]*/[^/]*{re.escape(TRACE_SUFFIX)}\z"
    )


def vehicle_folder(path: ColumnOrName) -> Column:
    """Extract the second path segment, which is the vehicle ID."""
    return F.substring_index(F.substring_index(path, "/", 2), "/", -1)


def file_name(path: ColumnOrName) -> Column:
    """Extract the last path segment."""
    return F.substring_index(path, "/", -1)


def archived_path(path: ColumnOrName) -> Column:
    """Return the archive destination for a file in the ingest directory."""
    return F.concat(
        F.lit(ARCHIVE_DIR), F.substr(as_column(path), F.lit(len(INGEST_DIR) + 1))
    )


def escape_path(path: ColumnOrName) -> Column:
    """Escape a path to make it filesystem-safe and prevent path traversal."""
    for pattern, replacement in _ESCAPES:
        path = F.regexp_replace(path, pattern, replacement)
    return path


def unescape_path(path: ColumnOrName) -> Column:
    """Restore a path escaped by ``escape_path``."""
    return F.replace(
        F.replace(as_column(path), F.lit(_SEGMENT_ESCAPE_PREFIX)),
        F.lit("%25"),
        F.lit("%"),
    )
