"""Grouped map helpers that batch small groups together and split large groups into bounded tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.arrays import run_offsets
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table

# Takes a batch of complete groups and the offsets of those groups.
GroupKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def map_groups(df: DataFrame, key: str, kernel: GroupKernel, schema: str) -> DataFrame:
    """Group rows by the integer column ``key`` and apply ``kernel`` to batches of complete groups.

    The caller is responsible for bounding the group size.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(batch[key].to_numpy())
            if len(offsets) > 2:
                yield kernel(batch[: offsets[-2]], offsets[:-1])
            pending = [batch[offsets[-2] :]]
        for batch in pending:
            yield kernel(batch, np.array([0, len(batch)]))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )


def find_hot_keys(df: DataFrame, threshold: int) -> DataFrame:
    """Return a scratch table of the ``key`` values that have more than ``threshold`` rows."""
    return write_scratch_table(
        df.groupBy("key").count().filter(F.col("count") > threshold).drop("count")
    )


def map_tiles(
    df: DataFrame, bucket_col: str, row_weight: Column, kernel: GroupKernel, schema: str
) -> DataFrame:
    """Run ``map_groups`` for pairwise comparisons within each ``key``, splitting skewed groups.

    ``row_weight`` is the fraction of a tile's capacity that a row uses. A group that exceeds one tile is
    hash-bucketed by ``bucket_col``, and each pair of buckets forms a tile. Every pair of rows in the group
    therefore still shares a tile, and the tiles are distributed across the cluster.
    """
    bucket_counts = df.groupBy("key").agg(
        F.least(F.ceil(2 * F.sum(row_weight)), F.count("*")).cast("int").alias("parts")
    )
    hot_keys = write_scratch_table(bucket_counts.filter("parts > 2"))
    if hot_keys.isEmpty():
        return map_groups(df, "key", kernel, schema)
    bucket = F.pmod(F.hash(bucket_col), "parts")
    other_buckets = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), bucket)
    tile_keys = F.transform(
        other_buckets,
        lambda other: F.xxhash64(
            "key", F.least(bucket, other), F.greatest(bucket, other)
        ),
    )
    joined = lookup_join(df, hot_keys, ["key"], "left")
    tiled = joined.withColumn(
        "key", F.explode(F.coalesce(tile_keys, F.array("key")))
    ).drop("parts")
    return map_groups(tiled, "key", kernel, schema)
