"""Fixtures for the recorded corpus."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Return the corpus texts keyed by ``doc_id``, in ascending ID order."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
