"""Look up the price of fuel or electricity in a vehicle's zone at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.sizing import broadcast_limit, estimated_bytes
from fleetwake.session import materialize

# SQL expression for each price column's energy kind, evaluated on rows that include the vehicle columns.
_ENERGY_KINDS = {"fuel_price": "fuel_kind", "electricity_price": "'electricity'"}
_TARIFF_KEYS = ["price_zone", "energy_kind"]

# Price tables up to this size (a few thousand rows) are small enough for a broadcast range join within each zone.
_BROADCAST_THRESHOLD_BYTES = 32 * 2**10


def with_prices(
    rows: DataFrame, prices: DataFrame, time: str, *columns: str
) -> DataFrame:
    """Add ``fuel_price``, ``electricity_price`` or both for each row's zone as of ``time``.

    ``rows`` must include the vehicle's ``price_zone`` and, for fuel, its ``fuel_kind``. If prices share a
    ``valid_from``, the highest ``price_id`` is kept as a correction. Entries containing nulls are dropped.
    """
    changes = (
        prices.dropna()
        .groupBy(*_TARIFF_KEYS, "valid_from")
        .agg(*named_columns(price="max_by(unit_price, price_id)"))
    )
    can_broadcast = estimated_bytes(prices) <= min(
        _BROADCAST_THRESHOLD_BYTES, broadcast_limit(rows.sparkSession)
    )
    join_prices = _lookup_join_prices if can_broadcast else _asof_join_prices
    for column in columns:
        priced = join_prices(
            rows.withColumn("energy_kind", F.expr(_ENERGY_KINDS[column])), changes, time
        )
        rows = priced.select(*rows.columns, F.col("price").alias(column))
    return rows


def _lookup_join_prices(rows: DataFrame, changes: DataFrame, time: str) -> DataFrame:
    tariff_window = Window.partitionBy(*_TARIFF_KEYS).orderBy("valid_from")
    periods = changes.withColumn(
        "valid_until", F.lead("valid_from").over(tariff_window)
    )
    range_condition = (
        f"valid_from <= {time} AND (valid_until IS NULL OR {time} < valid_until)"
    )
    return lookup_join(rows, periods, _TARIFF_KEYS, "left", range_condition)


def _asof_join_prices(rows: DataFrame, changes: DataFrame, time: str) -> DataFrame:
    return asof_join(
        materialize(rows),
        _TARIFF_KEYS,
        time,
        price=Lookup(changes, "valid_from", "price"),
    )
