"""Compare the signal catalog with observed telemetry: wire names, alias edits and state labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics.samples import convert_events, filter_events_by_signals
from fleetwake.catalog import BUILT_IN_CATALOG, STATE_SIGNALS, Catalog, EnumSignal
from fleetwake.functions import values
from fleetwake.functions.columns import named_columns

_ALIAS_KEYS = ["signal_name", "wire_name"]


def build_alias_table(
    spark: SparkSession, catalog: Catalog = BUILT_IN_CATALOG
) -> DataFrame:
    """Return the catalog's ``signal_name`` and ``wire_name`` pairs as a DataFrame."""
    pairs = F.array(*(F.struct(*map(F.lit, pair)) for pair in catalog.aliases()))
    return spark.range(1).select(
        F.inline(pairs.cast("array<struct<signal_name: string, wire_name: string>>"))
    )


def apply_alias_edits(aliases: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply alias edits in ascending ``edit_id`` order; ``built_in`` flags the original aliases.

    ``add`` and ``merge`` extend a signal's wire names and ``set`` replaces them. Incomplete edits
    and unknown edit kinds are ignored. No sequential replay is needed: a name is retained if it was
    last added at or after its signal's latest ``set``.
    """
    edits = edits.filter(
        "signal_name IS NOT NULL AND wire_names IS NOT NULL AND edit_kind IN ('add', 'merge', 'set')"
    )
    latest_resets = (
        edits.filter("edit_kind = 'set'")
        .groupBy("signal_name")
        .agg(*named_columns(last_set="max(edit_id)"))
    )
    return (
        edits.selectExpr(
            "signal_name", "explode(array_compact(wire_names)) AS wire_name", "edit_id"
        )
        .unionByName(aliases.select(*_ALIAS_KEYS), allowMissingColumns=True)
        .groupBy(*_ALIAS_KEYS)
        .agg(
            *named_columns(
                built_in="bool_or(edit_id IS NULL)", last_added="max(edit_id)"
            )
        )
        .join(latest_resets, "signal_name", "left")
        .filter("last_set IS NULL OR last_added >= last_set")
        .select(*_ALIAS_KEYS, "built_in")
    )


def count_alias_usage(aliases: DataFrame, events: DataFrame) -> DataFrame:
    """Add the number of matching events and distinct vehicles to each alias."""
    usage = events.groupBy("wire_name").agg(
        *named_columns(
            event_count="count(*)", vehicle_count="count(DISTINCT vehicle_id)"
        )
    )
    count_cols = ["event_count", "vehicle_count"]
    return (
        aliases.join(usage, "wire_name", "left")
        .fillna(0, count_cols)
        .select(*aliases.columns, *count_cols)
    )


def profile_wire_names(
    events: DataFrame, catalog: Catalog = BUILT_IN_CATALOG
) -> DataFrame:
    """Profile every wire name in the events to help identify candidates for the catalog."""
    # Count by value and by vehicle in a single scan. Each grouping set has nulls in the other set's column.
    grouping_sets = [["wire_name", "raw_value"], ["wire_name", "vehicle_id"]]
    counts = events.groupingSets(
        grouping_sets, "wire_name", "raw_value", "vehicle_id"
    ).agg(*named_columns(events="count(*)"))
    agg_exprs = {
        "event_count": "sum(events) FILTER (WHERE raw_value IS NOT NULL)",
        "vehicle_count": "count(vehicle_id)",
        "distinct_values": "count(raw_value)",
        "number_events": "sum(if(number IS NULL, 0, events))",
        "min_number": "min(number)",
        "max_number": "max(number)",
        "max_length": "bigint(max(length(raw_value)))",
        "top_value": "min_by(raw_value, struct(-events, raw_value)) FILTER (WHERE raw_value IS NOT NULL)",
    }
    profiles = (
        counts.withColumn("number", values.to_number("raw_value"))
        .groupBy("wire_name")
        .agg(*named_columns(**agg_exprs))
    )
    with_signal_names = profiles.join(
        build_alias_table(events.sparkSession, catalog), "wire_name", "left"
    )
    return with_signal_names.select("wire_name", "signal_name", *agg_exprs)


def profile_state_values(
    events: DataFrame, signals: Sequence[EnumSignal] = STATE_SIGNALS
) -> DataFrame:
    """Return each state signal's distinct raw values with their one-based and zero-based codes and labels.

    ``passed_code`` is the code obtained when digit-only values are interpreted as codes instead of labels.
    """
    raw_counts = (
        filter_events_by_signals(events, signals)
        .groupBy("wire_name", "raw_value")
        .count()
    )
    counts = (
        convert_events(raw_counts, signals)
        .groupBy("signal_name", "raw_value")
        .agg(*named_columns(samples="sum(count)"))
    )

    labels = F.coalesce(
        *(
            F.when(F.col("signal_name") == signal.name, signal.label_array)
            for signal in signals
        )
    )
    one_based_code, zero_based_code = (
        values.encode_label("raw_value", "labels", first_code) for first_code in (1, 0)
    )
    code_cols = named_columns(
        known="array_contains(labels, raw_value)",
        state_code=one_based_code,
        decoded_label=values.decode_code(one_based_code, "labels"),
        zero_based_code=zero_based_code,
        zero_based_label=values.decode_code(zero_based_code, "labels", first_code=0),
        passed_code=F.coalesce(
            values.code_from_digits("raw_value", "labels"), one_based_code
        ),
    )
    return counts.withColumn("labels", labels).select(*counts.columns, *code_cols)
