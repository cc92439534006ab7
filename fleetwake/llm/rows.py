"""Column expressions shared by the corpus operators.

An operator first nests the input columns in a single struct, ``row``, so that their names cannot
collide with its intermediate columns.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column, let
from fleetwake.llm.arrays import BLOCK_BYTES, byte_slices
from fleetwake.operators.sizing import scanned_bytes
from fleetwake.session import write_scratch_table

# Sentinel that makes null ids sort last.
_MAX_ID = 2**63 - 1

_MIN_SHUFFLE_CLEANUP_BYTES = 32 * 2**20
_FINALIZER_WAIT_SECONDS = 0.1


def nest_columns(df: DataFrame) -> DataFrame:
    """Nest all columns in a struct named ``row``."""
    return df.select(F.struct("*").alias("row"))


def unnest_columns(nested: DataFrame, **new_columns: ColumnOrName) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any columns of the same name."""
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, as_column(column))
    return nested.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Build the join and sort key for nested documents: the id (nulls last), then a text hash to break ties."""
    doc_id = F.col("row.doc_id").cast("bigint")
    content_hash = F.xxhash64(doc_id.isNull(), F.isnull("row.text"), "row.text")
    # Match the type read back from a table. Otherwise a join would cast the key and shuffle again.
    return F.struct(F.coalesce(doc_id, F.lit(_MAX_ID)), content_hash).cast(
        "struct<major: bigint, minor: bigint>"
    )


def digest(value: ColumnOrName) -> Column:
    """Hash a string to a 128-bit join key with the same fields as ``document_key``."""
    value = as_column(value)
    return F.struct(
        F.xxhash64(value).alias("major"), F.xxhash64(F.lit(1), value).alias("minor")
    )


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def map_blocks(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to size-limited blocks of byte strings in an Arrow UDF. It must return one result per value."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[block]) for block in byte_slices(batch, block_bytes)]
        )

    # Only marking the UDF nondeterministic stops the optimizer from re-evaluating it in a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(values)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``[start, end)`` spans and return them in ascending order."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(
        sorted_bounds,
        lambda bounds: merge_sorted_bounds(bounds["starts"], bounds["ends"]),
    )


def sum_span_lengths(spans: ColumnOrName) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join documents to their results with a sort-merge join, regardless of input size.

    The results are never broadcast: they grow with the corpus, and their size on disk is a poor estimate
    of their size in memory.
    """
    return documents.join(results.hint("merge"), join_key, how)


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the output of a corpus-sized shuffle and free its disk space for the next shuffle."""
    table = write_scratch_table(df)
    release_shuffle_files(df)
    return table


def release_shuffle_files(df: DataFrame) -> None:
    """Trigger shuffle file cleanup for a DataFrame that was just written, if the files may be large.

    Spark removes them only after their plan is garbage collected, which may take half an hour. The latest
    plan survives the first collection, so a second one runs after a pause for finalizers.
    """
    if scanned_bytes(df) >= _MIN_SHUFFLE_CLEANUP_BYTES:
        collect_garbage = df.sparkSession._jvm.System.gc
        collect_garbage()
        time.sleep(_FINALIZER_WAIT_SECONDS)
        collect_garbage()
