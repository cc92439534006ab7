"""Read and restore trace files, stored as gzipped JSON Lines under ``<root>/ingest/<vehicle>/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.paths import INGEST_DIR, is_trace_file
from fleetwake.session import materialize
from fleetwake.sources.folders import Folder

# Target maximum of compressed bytes per task, and the size up to which a file is too small to cause skew.
BYTES_PER_TASK = 128 * 2**20
_SMALL_FILE_BYTES = 2**20


def read_trace_lines(
    spark: SparkSession, root: str | Folder, listing_df: DataFrame | None = None
) -> DataFrame:
    """Read the ingest folder's trace files as ``rawpath``, ``line_no`` and ``line_text``, balanced across tasks.

    Pass ``listing_df`` to reuse an existing file listing. Exactly the trace files in that listing are read.
    """
    root = Folder.at(spark, root)
    listing_df = (
        materialize(root.list_files(spark, INGEST_DIR))
        if listing_df is None
        else listing_df
    )
    traces_df = listing_df.filter(is_trace_file("rawpath"))
    total_bytes, max_file_bytes = traces_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    size_threshold = max(total_bytes // num_partitions, _SMALL_FILE_BYTES)
    return _read_lines(
        root,
        traces_df,
        num_partitions,
        size_threshold if max_file_bytes > size_threshold else None,
    )


def stream_trace_lines(root: Folder, listing_df: DataFrame) -> DataFrame:
    """Read trace lines from a streaming file listing, with the same columns as ``read_trace_lines``."""
    num_partitions = listing_df.sparkSession.sparkContext.defaultParallelism
    return _read_lines(
        root,
        listing_df.filter(is_trace_file("rawpath")),
        num_partitions,
        BYTES_PER_TASK,
    )


def restore_uploads(files_df: DataFrame, lines_df: DataFrame, root: Folder) -> None:
    """Rebuild an upload folder from its file and line tables, skipping folder markers."""
    root.storage.make_folder(INGEST_DIR)
    objects_df = lines_df.unionByName(
        files_df.select("rawpath"), allowMissingColumns=True
    )
    root.write_lines(objects_df.filter("NOT endswith(rawpath, '/')"))


def _read_lines(
    root: Folder, traces_df: DataFrame, num_partitions: int, size_threshold: int | None
) -> DataFrame:
    """Read trace files into one row per line.

    Gzip is not splittable, so lines from files over ``size_threshold`` bytes are repartitioned after reading.
    For other files, only the paths are shuffled.
    """

    def read_file_lines(files_df: DataFrame) -> DataFrame:
        text_expr = r"if(endswith(block, '\n'), left(block, length(block) - 1), block)"
        blocks_df = root.read_files(files_df.repartition(num_partitions))
        lines_df = blocks_df.selectExpr(
            "rawpath",
            "first_line",
            rf"posexplode(split({text_expr}, '\n')) AS (place, line_text)",
        )
        return lines_df.selectExpr(
            "rawpath", "first_line + place AS line_no", "line_text"
        )

    if size_threshold is None:
        return read_file_lines(traces_df)
    is_large = F.col("size") > size_threshold
    return read_file_lines(traces_df.filter(~is_large)).union(
        read_file_lines(traces_df.filter(is_large)).repartition(num_partitions)
    )
