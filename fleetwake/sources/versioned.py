"""A partitioned Parquet table with atomic, versioned updates.

Overwriting a folder that a job also reads loses data if the job fails midway. Instead, each update writes
only the changed partitions to a new folder and then commits a small JSON manifest that
lists the table's data folders. Updates are therefore atomic, earlier versions
remain readable, and no data is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from fleetwake.session import file_settings
from fleetwake.sources.folders import Folder

# A predicate on a partition's string value. Dates use ISO format, so they compare chronologically.
PartitionFilter = Callable[[str], bool]

Combine = Callable[[DataFrame], DataFrame]

_PARTITION = "part"


def _all_partitions(_: str) -> bool:
    return True


@dataclass(frozen=True)
class _Snapshot:
    version: int = 0
    batch_id: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A table with the given schema, partitioned by a date or short string derived from its columns.

    If ``combine`` is given to merge rows by key, appends act as merge-on-read upserts: rows are merged on
    read or compaction, so the cost of an update depends only on the new rows. A key must stay in one partition.

    Streams pass a ``batch_id`` with each update so that replayed batches are skipped. An update
    raises ``FileExistsError`` if another writer has committed since this instance opened the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        schema: str,
        partition_by: Column,
        combine: Combine | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._combine = combine or (lambda df: df)
        self._folder = Folder.at(spark, location)
        self._own = self._snapshot()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        return max(
            (
                int(name)
                for name in self._folder.storage.names("versions")
                if name.isdigit()
            ),
            default=0,
        )

    def read(
        self,
        partition_filter: PartitionFilter = _all_partitions,
        version: int | None = None,
    ) -> DataFrame:
        """Read the matching partitions as of ``version``, which defaults to the latest."""
        return self._read(self._snapshot(version), partition_filter, self._combine)

    def read_merging_appends(self) -> DataFrame:
        """Read all rows, merging only partitions with multiple writes. Each write must already be merged by key."""
        snapshot = self._snapshot()
        compacted_df = self._read(
            snapshot, lambda value: len(snapshot.folders[value]) == 1, lambda df: df
        )
        return compacted_df.unionByName(
            self._read(
                snapshot, lambda value: len(snapshot.folders[value]) > 1, self._combine
            )
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df`` as strings."""
        return {
            str(value)
            for (value,) in df.select(self._partition_by).distinct().collect()
        }

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        self.replace(self._combine(df), lambda _: False, batch_id)

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = _all_partitions,
        batch_id: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Atomically clear the matching partitions and add the rows of ``df``.

        Set ``gathered`` to skip the shuffle when rows are already clustered, with few table partitions per task.
        """
        current = self._own
        if batch_id is not None and batch_id <= current.batch_id:
            return
        data_path = f"data/{current.version + 1}-{uuid.uuid4().hex[:8]}"
        partitioned_df = df.withColumn(_PARTITION, self._partition_by)
        partitioned_df = (
            partitioned_df if gathered else partitioned_df.hint("rebalance", _PARTITION)
        )
        with file_settings(df.sparkSession):
            partitioned_df.write.partitionBy(_PARTITION).parquet(
                str(self._folder / data_path)
            )

        folders = {
            value: list(paths)
            for value, paths in current.folders.items()
            if not partition_filter(value)
        }
        for name in self._folder.storage.names(data_path):
            if name.startswith(f"{_PARTITION}="):
                folders.setdefault(name.partition("=")[2], []).append(
                    f"{data_path}/{name}"
                )
        new_snapshot = _Snapshot(
            current.version + 1,
            current.batch_id if batch_id is None else batch_id,
            folders,
        )
        self._folder.create_file(
            self._spark,
            f"versions/{new_snapshot.version}",
            json.dumps(asdict(new_snapshot)),
        )
        self._own = new_snapshot

    def compact(self, max_pieces: int = 32) -> None:
        """Compact small files by rewriting partitions that have more than ``max_pieces`` data folders."""
        fragmented = {
            value
            for value, paths in self._own.folders.items()
            if len(paths) > max_pieces
        }
        if fragmented:
            self.replace(self.read(fragmented.__contains__), fragmented.__contains__)

    def superseded_folders(self) -> list[str]:
        """List the folders referenced only by earlier versions, so the storage owner can expire them."""
        snapshots = [self._snapshot(version) for version in range(self.version + 1)]
        *earlier, current = [
            {path for paths in snapshot.folders.values() for path in paths}
            for snapshot in snapshots
        ]
        return [
            str(self._folder / path) for path in sorted(set().union(*earlier) - current)
        ]

    def _read(
        self, snapshot: _Snapshot, partition_filter: PartitionFilter, combine: Combine
    ) -> DataFrame:
        folders = snapshot.folders
        paths = [
            str(self._folder / path)
            for value in filter(partition_filter, folders)
            for path in folders[value]
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        with file_settings(self._spark):
            df = self._spark.read.schema(self._schema).parquet(*paths)
        return combine(df)

    def _snapshot(self, version: int | None = None) -> _Snapshot:
        version = self.version if version is None else version
        if version == 0:
            return _Snapshot()
        return _Snapshot(
            **json.loads(self._folder.storage.read_text(f"versions/{version}"))
        )
