"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are range-partitioned on an integer sort key. Each pass counts the exact bytes between candidate
boundaries (probes), and refines the histogram only around boundaries that are still out of tolerance.
These passes read only keys and sizes. Full rows are shuffled once, directly to their final partition.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column, named_columns
from fleetwake.llm.rows import document_key, unnest_columns, encode_utf8
from fleetwake.operators.sizing import shuffle_partitions
from fleetwake.session import write_scratch_table

ID_BYTES = 8

# The sort key packs the caller's 64-bit key above this many hash bits, which just fits the widest decimal.
_HASH_BITS = 62
_KEY_TYPE = "decimal(38, 0)"

_PROBES_PER_PASS = 2048
_MIN_PROBES_PER_BIN = 8

# Partitions within a shard only add parallelism, so they may be off by this fraction of a partition's size.
_PARTITION_TOLERANCE = 0.1


class _HistogramBin(NamedTuple):
    """Key range, row count and byte size of the rows between two probes."""

    low: int
    high: int
    rows: int
    size: int


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 1e-4,
    key: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the row's consecutive position within its shard.

    A row's size is its text's UTF-8 byte length plus 8. Shards are contiguous ranges ordered by an optional
    integer ``key`` and then by a seeded hash of id and text. The hash randomizes the order, spreads out
    sources and duplicate texts, and allows a hot key to be split across shards. Each shard's size is within
    ``tolerance`` of the mean, or as close as possible without splitting rows.

    Null and empty texts have zero bytes, and long texts are never split. A null key is treated as 0, and a
    null id is hashed like any other. Duplicate rows get consecutive slots in the same shard. With fewer
    rows than shards, some shards stay empty. Empty input returns no rows. Other columns are preserved
    unless an output column has the same name.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance cannot be negative"
        )
    high_bits = (
        F.lit(0) if key is None else F.coalesce(as_column(key).cast("bigint"), F.lit(0))
    )
    low_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    sort_key = high_bits.cast(_KEY_TYPE) * 2**_HASH_BITS + low_bits
    size = F.octet_length(encode_utf8("text")).cast("bigint") + ID_BYTES
    keyed = documents.select(*named_columns(row=F.struct("*"), key=sort_key, size=size))

    # Split each shard into partitions so that sort and write parallelism is not limited by the shard count.
    partitions_per_shard = math.ceil(
        shuffle_partitions(documents.sparkSession) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    tolerances = [
        (
            _PARTITION_TOLERANCE / num_partitions
            if i % partitions_per_shard
            else tolerance / 2 / num_shards
        )
        for i in range(1, num_partitions)
    ]
    bins, split_indices = _find_range_boundaries(
        write_scratch_table(keyed.select("key", "size")), tolerances
    )

    boundaries = [bins[i].low for i in split_indices if i < len(bins)]
    cumulative_rows = [0, *accumulate(bin_.rows for bin_ in bins)]
    row_offsets = [0, *(cumulative_rows[i] for i in split_indices)]
    slot_offsets = [
        row_offsets[i] - row_offsets[i - i % partitions_per_shard]
        for i in range(num_partitions)
    ]

    partitioned = keyed.withColumn(
        "part", _search_sorted(boundaries, F.col("key"))
    ).repartitionById(num_partitions, "part")
    row_index = (
        F.row_number().over(Window.partitionBy("part").orderBy("key", document_key()))
        - 1
    )
    with_slots = partitioned.withColumn(
        "slot", _array_literal(slot_offsets, "bigint")[F.col("part")] + row_index
    )
    return unnest_columns(
        with_slots,
        size="size",
        shard=f"int(part div {partitions_per_shard})",
        slot="slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shard_documents`` to a new directory, partitioned by ``shard`` with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_range_boundaries(
    sizes: DataFrame, tolerances: Sequence[float]
) -> tuple[list[_HistogramBin], list[int]]:
    """Return a key histogram and the bin indices at which to split it into equal-sized partitions.

    ``tolerances`` gives each boundary's allowed deviation from its target, as a fraction of total bytes.
    """
    bins = _collect_histogram(sizes, F.lit(0))
    while bins:
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        split_indices, coarse_bins = [], set()
        for split_number, tolerance in enumerate(tolerances, 1):
            target = byte_offsets[-1] * split_number / (len(tolerances) + 1)
            i = bisect_right(byte_offsets, target) - 1
            split_indices.append(
                i if target - byte_offsets[i] <= byte_offsets[i + 1] - target else i + 1
            )
            if (
                abs(byte_offsets[split_indices[-1]] - target)
                > tolerance * byte_offsets[-1]
                and bins[i].low < bins[i].high
            ):
                coarse_bins.add(bins[i])
        if not coarse_bins:
            return bins, split_indices
        bins = sorted(
            [
                *(bin_ for bin_ in bins if bin_ not in coarse_bins),
                *_refine_histogram(sizes, sorted(coarse_bins)),
            ]
        )
    return [], [0] * len(tolerances)


def _refine_histogram(
    sizes: DataFrame, bins: Sequence[_HistogramBin]
) -> list[_HistogramBin]:
    """Split each bin at evenly spaced probes."""
    probes_per_bin = max(_MIN_PROBES_PER_BIN, _PROBES_PER_PASS // len(bins))
    probes = sorted(
        {
            bin_.low + (bin_.high - bin_.low + 1) * i // probes_per_bin
            for bin_ in bins
            for i in range(probes_per_bin)
        }
    )
    key = F.col("key")
    bin_index = _search_sorted([bin_.low for bin_ in bins], key) - 1
    in_bin = key <= F.get(_array_literal([bin_.high for bin_ in bins]), bin_index)
    return _collect_histogram(sizes.filter(in_bin), _search_sorted(probes, key))


def _collect_histogram(sizes: DataFrame, bin_index: Column) -> list[_HistogramBin]:
    """Aggregate rows into sorted bins, collecting at most one row per probe to the driver."""
    aggregates = named_columns(
        low="min(key)", high="max(key)", rows="count(*)", size="sum(size)"
    )
    histogram = sizes.groupBy(bin_index.alias("cell")).agg(*aggregates).drop("cell")
    return sorted(_HistogramBin(*map(int, row)) for row in histogram.collect())


def _search_sorted(bounds: Sequence[int], key: Column) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = _array_literal(bounds)
    steps = F.lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda rank, step: F.when(
            F.get(bounds_array, rank + step - 1) <= key, rank + step
        ).otherwise(rank),
    )


def _array_literal(values: Sequence[int], element_type: str = _KEY_TYPE) -> Column:
    """Build an array literal from a JSON string, so that a long list reaches the JVM in one call."""
    return F.from_json(F.lit(str(list(values))), f"array<{element_type}>")
