"""Read and write vehicle profiles, stored as one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.functions.columns import named_columns
from fleetwake.session import materialize
from fleetwake.sources.folders import Folder


def read_profile_documents(spark: SparkSession, folder: str | Folder) -> DataFrame:
    """Return ``profile_file`` and ``profile_json`` for every file, without validating its content."""
    folder = Folder.at(spark, folder)
    files_df = materialize(folder.list_files(spark).select("rawpath"))
    # Empty files produce no blocks. The left join keeps them so they can be reported as invalid profiles.
    contents_df = files_df.join(
        folder.read_files(files_df, whole=True), "rawpath", "left"
    )
    return contents_df.select(
        *named_columns(profile_file="rawpath", profile_json="coalesce(block, '')")
    )


def write_profile_documents(documents_df: DataFrame, folder: Folder) -> None:
    """Write each ``profile_json`` to a file named by its ``profile_file``."""
    folder.storage.make_folder()
    folder.write_lines(
        documents_df.selectExpr(
            "profile_file AS rawpath",
            "1 AS line_no",
            "nullif(profile_json, '') AS line_text",
        )
    )
