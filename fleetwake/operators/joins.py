"""Lookup joins for large, skewed fact tables: broadcast if the dimension is small enough, otherwise salted."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column
from fleetwake.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    is_derived,
    shuffle_partitions,
)
from fleetwake.session import write_scratch_table

_MAX_SALTS = 256

# Shuffle budget per cluster core for all salted copies of a dimension combined.
_SALT_BYTES_PER_CORE = 16 * 2**20

# Fraction of fact rows sampled to detect hot keys. Sampling affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 5
_MAX_HOT_KEYS = 256


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: ColumnOrName | None = None,
    growth: int = 1,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``, keeping one copy of the key columns.

    A dimension within the session's broadcast threshold is broadcast, so the facts are not shuffled.
    A moderately larger one is replicated once per salt, spreading each key's facts over that many tasks.
    A derived dimension that appears too large to replicate is first written to a scratch table and measured,
    since its size estimate is unreliable. A dimension that really is too large falls back to ``hot_key_join``.
    ``growth`` is the factor by which an ``explode`` has expanded the dimension, which Spark's estimate misses.
    """
    _validate_join_type(how)
    spark = facts.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_broadcast_bytes = broadcast_limit(spark)
    num_salts = min(_MAX_SALTS, 4 * cores)
    max_replicable_bytes = cores * _SALT_BYTES_PER_CORE // num_salts

    dimension_bytes = estimated_bytes(dimension) * growth
    if dimension_bytes > max(max_broadcast_bytes, max_replicable_bytes) and is_derived(
        dimension
    ):
        dimension = write_scratch_table(dimension)
        dimension_bytes = estimated_bytes(dimension)
    if dimension_bytes <= max_broadcast_bytes:
        return _join(facts, F.broadcast(dimension), keys, how, condition)
    if dimension_bytes <= max_replicable_bytes:
        return _salted_join(facts, dimension, keys, how, condition, F.lit(num_salts))
    return hot_key_join(facts, dimension.hint("merge"), keys, how, condition)


def hot_key_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: ColumnOrName | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but salt only the hot keys so that the dimension can be of any size.

    Each key's salt count is proportional to its share of the fact rows, which requires an extra scan of the keys.
    """
    _validate_join_type(how)
    fact_types = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(fact_types[key]) for key in keys))
    sampled = facts.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sampled.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(_MAX_HOT_KEYS + 1)
    )
    rows_per_salt = max(
        counts.pop(None, 0) / (2 * shuffle_partitions(facts.sparkSession)),
        _MIN_SAMPLED_ROWS,
    )
    salt_counts = {
        key: math.ceil(count / rows_per_salt)
        for key, count in counts.items()
        if count > rows_per_salt
    }
    if not salt_counts:
        return _join(facts, dimension, keys, how, condition)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    return _salted_join(facts, dimension, keys, how, condition, num_salts)


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup follows the rows of the facts, which a {how!r} join does not"
        )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: ColumnOrName | None,
    num_salts: Column,
) -> DataFrame:
    # Hashing the partition id spreads out even duplicate rows. Unlike a random salt, this is stable across retries.
    hash_cols = [
        name for name, dtype in facts.dtypes if dtype in ("timestamp", "bigint")
    ]
    facts = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
    )
    dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return _join(facts, dimension, [*keys, "_salt"], how, condition).drop("_salt")


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: ColumnOrName | None,
) -> DataFrame:
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= as_column(condition)
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
