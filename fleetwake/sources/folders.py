"""List, read, write and move files on the executors, using any file system that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.paths import escape_path, unescape_path
from fleetwake.session import default_settings
from fleetwake.sources.storage import BLOCK_SCHEMA, LISTING_SCHEMA, Storage

# Maps Hadoop S3A config keys, without the "fs.s3a." prefix, to Arrow S3 client options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

# Limit the batch size: a row may be a whole block of lines, and Python holds several copies while deserializing.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}


@dataclass(frozen=True)
class Folder:
    """A folder identified by its fully qualified URI.

    Recorded paths may contain segments that are not valid file names: empty strings, ``.`` and ``..``.
    If ``escaped`` is set, these are stored percent-encoded, and methods accept and return decoded paths.
    """

    scheme: str
    authority: str
    path: str
    escaped: bool = False
    s3_options: Mapping[str, str] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def at(
        cls, spark: SparkSession, location: str | Folder, escaped: bool = False
    ) -> Folder:
        """Resolve a location as Spark does, so a path without a scheme uses the cluster's default file system."""
        if isinstance(location, Folder):
            return location
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        hadoop_conf = spark._jsc.hadoopConfiguration()
        uri = path.getFileSystem(hadoop_conf).makeQualified(path).toUri()
        scheme = uri.getScheme()
        authority = uri.getAuthority() or ""
        options = s3_options(hadoop_conf.get, authority) if scheme == "s3a" else {}
        return cls(scheme, authority, uri.getPath().rstrip("/"), escaped, options)

    def __str__(self) -> str:
        return f"{self.scheme}://{self.authority}{self.path}"

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path}/{name}")

    @property
    def storage(self) -> Storage:
        """A serializable storage client for this folder, usable on executors."""
        return Storage(self.scheme, self.authority, self.path, self.s3_options)

    def list_files(self, spark: SparkSession, subfolder: str = "") -> DataFrame:
        """Recursively list ``rawpath``, ``size`` and ``uploaded_at`` for all files, including empty and hidden ones.

        One task lists the top level, then the subfolders are listed in parallel.
        """
        storage = self.storage
        root_df = spark.range(1, numPartitions=1).select(
            F.lit(subfolder).alias("rawpath"), F.lit(True).alias("is_folder")
        )
        top_level_df = root_df.mapInArrow(
            lambda batches: storage.open_folders(batches, recursive=False),
            LISTING_SCHEMA,
        )
        listing_df = top_level_df.repartition(
            spark.sparkContext.defaultParallelism, "rawpath"
        ).mapInArrow(
            lambda batches: storage.open_folders(batches, recursive=True),
            LISTING_SCHEMA,
        )
        return listing_df.filter("NOT is_folder").select(
            *named_columns(
                rawpath=self._decoded(F.col("rawpath")),
                size="size",
                uploaded_at="timestamp_micros(modified)",
            )
        )

    def read_files(self, files_df: DataFrame, whole: bool = False) -> DataFrame:
        """Read each ``rawpath`` as blocks of complete lines, or as a single block if ``whole`` is set.

        Returns ``rawpath``, the 1-based ``first_line`` number and ``block``. Empty files produce no rows.
        Each task reads the files in its partition. Unlike Spark's text source, this avoids a second
        listing and accepts any file name, including those that start with ``_`` or ``.`` or contain a colon.
        """
        storage = self.storage
        paths_df = files_df.select(self._encoded("rawpath"))
        blocks_df = paths_df.mapInArrow(
            lambda batches: storage.read_files(batches, whole), BLOCK_SCHEMA
        )
        return blocks_df.withColumns(
            {
                "rawpath": self._decoded(F.col("rawpath")),
                "block": F.expr("string(block)"),
            }
        )

    def create_file(self, spark: SparkSession, path: str, text: str) -> None:
        """Atomically create a small file. If it already exists, leave it unchanged and raise ``FileExistsError``."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        hadoop = spark._jvm.org.apache.hadoop.fs
        self.storage.write_files([(temp_path, text)])
        source, target = (hadoop.Path(str(self / name)) for name in (temp_path, path))
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), spark._jsc.hadoopConfiguration()
        )
        try:
            file_context.rename(
                source,
                target,
                spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0),
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(
                    f"{self / path} has been written by someone else"
                ) from None
            raise

    def write_lines(self, lines_df: DataFrame, block_lines: int = 1_000) -> None:
        """Write one text file per ``rawpath``, ordered by ``line_no`` and gzipped if the path ends in ``.gz``.

        Null ``line_text`` values are skipped, so a path with only nulls produces an empty file. Lines are
        pre-aggregated into blocks across the cluster, so the task writing a file only concatenates its blocks.
        """
        text_expr = "array_join(sort_array(collect_list(struct(line_no, line_text || '\\n' AS line))).line, '')"
        block_index = F.expr(f"coalesce(line_no div {block_lines}, 0) AS block")
        blocks_df = lines_df.groupBy("rawpath", block_index).agg(
            *named_columns(text=text_expr)
        )
        partitioned_df = blocks_df.repartition(
            lines_df.sparkSession.sparkContext.defaultParallelism, "rawpath"
        )
        sorted_df = partitioned_df.sortWithinPartitions("rawpath", "block").select(
            self._encoded("rawpath"), "text"
        )
        _foreach_partition(sorted_df, self.storage.write_files)

    def move_files(self, moves_df: DataFrame) -> None:
        """Move each file from its ``source`` to its ``target`` path. Moves are idempotent."""
        partitioned_df = moves_df.repartition(
            moves_df.sparkSession.sparkContext.defaultParallelism, "source"
        )
        _foreach_partition(
            partitioned_df.select(self._encoded("source"), self._encoded("target")),
            self.storage.move_files,
        )

    def _encoded(self, path_col: str) -> Column:
        return (
            escape_path(path_col).alias(path_col) if self.escaped else F.col(path_col)
        )

    def _decoded(self, path_col: Column) -> Column:
        return unescape_path(path_col) if self.escaped else path_col


def s3_options(get_conf: Callable[[str], str | None], bucket: str) -> dict[str, str]:
    """Translate Hadoop S3A settings to Arrow S3 options. Per-bucket settings take precedence over global ones."""
    options = {
        option: get_conf(f"fs.s3a.bucket.{bucket}.{key}") or get_conf(f"fs.s3a.{key}")
        for key, option in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}


def _foreach_partition(df: DataFrame, func: Callable[[Iterator[tuple]], None]) -> None:
    """Call ``func`` on the executors with an iterator over each partition's rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return iter(())

    with default_settings(df.sparkSession, _SMALL_BATCH_SETTINGS):
        df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
            "append"
        ).save()
