"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import frame

_SYLLABLES = ["ka", "lo", "mi", "ren", "tú", "sha", "Vo", "ne", "ßi", "da"]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row key size part shard slot document passage fingerprint leader found spans n_words n_hit contaminated kept "
    "failures policy score bits line place numbers removed_lines bytes copies content n_tokens ids start length offset"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, records, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


# Null IDs and texts, blank texts, duplicate rows, duplicate IDs, control characters and a very long text.
EDGE_CASE_RECORDS = [
    (None, None),
    (None, generate_text(901, 90)),
    (-1, None),
    (-2, ""),
    (-3, " \n\t\n"),
    (-4, generate_text(902, 90)),
    (-4, generate_text(902, 90)),
    (-4, generate_text(903, 30)),
    (-5, "\0😀 É\r\n"),
    (-(2**63), generate_text(904, 30_000)),
]
