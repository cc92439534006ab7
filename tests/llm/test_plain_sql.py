"""Tests comparing SQL-expressible corpus queries with their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from fleetwake.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries.CONTAMINATION_SQL),
        (queries.quality_verdicts, queries.QUALITY_SQL),
    ],
    ids=["contamination", "quality"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    actual = query(spark, corpus_dir)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())
