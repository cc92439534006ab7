"""Vehicle profiles: JSON documents that describe a model and define the signals it sends.

*Documents* have a ``profile_file`` and its contents, ``profile_json``. A *definition* is one typed
signal of a profile. A *reading* is an event joined on wire name to a definition in its vehicle's
profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.vehicles import inner_join_vehicles
from fleetwake.functions import values
from fleetwake.functions.columns import named_columns
from fleetwake.functions.documents import parse_json_object
from fleetwake.functions.times import utc_date
from fleetwake.operators.joins import lookup_join
from fleetwake.session import materialize

PROFILE_FIELDS = "meta: map<string, string>, signals: map<string, variant>"

# Required keys in a profile's "meta". Their values may be null.
META_KEYS = (
    "make",
    "model",
    "mod_year",
    "description",
    "vehicle_type",
    "vehicle_class",
    "energy_fuels",
    "energy_ports",
)

# Maps a signal's "type" in the profile JSON to its value type.
VALUE_TYPES = {
    "EnumTable": "enum",
    "StringTable": "string",
    "IntegerTable": "integer",
    "FloatTable": "float",
    "BooleanTable": "boolean",
}

# Profiles compress well, so their definitions are much larger than the file sizes suggest.
_DEFINITION_EXPANSION_FACTOR = 20


def describe_profiles(documents: DataFrame) -> DataFrame:
    """Return one row per document with a ``usable`` flag and, if usable, its vehicle model metadata."""
    return _parse_profiles(documents).select(
        "profile_file",
        "usable",
        "meta.make",
        "meta.model",
        values.to_integer("meta.mod_year").alias("model_year"),
        "meta.description",
        "meta.vehicle_type",
        "meta.vehicle_class",
        *named_columns(
            fuels="split(meta.energy_fuels, ',')",
            ports="split(meta.energy_ports, ',')",
            signal_count="bigint(array_size(array_distinct(map_keys(signals))))",
        ),
    )


def extract_signal_definitions(documents: DataFrame) -> DataFrame:
    """Return one row per signal of each usable profile, excluding unknown types and enums without labels."""
    # JSON allows duplicate keys; keep the last occurrence.
    signal_entries = (
        _parse_profiles(documents)
        .selectExpr(
            "profile_file",
            "reverse(map_keys(signals)) AS names",
            "posexplode(signals) AS (place, signal_name, spec)",
        )
        .filter("place = size(names) - array_position(names, signal_name)")
    )
    value_type_map = F.create_map(
        *(F.lit(text) for pair in VALUE_TYPES.items() for text in pair)
    )
    typed_entries = signal_entries.withColumn(
        "value_type", F.try_element_at(value_type_map, _get_spec_field("type"))
    )
    is_boolean = F.expr("value_type = 'boolean'")
    definitions = typed_entries.select(
        "profile_file",
        "signal_name",
        "value_type",
        *named_columns(
            wire_names=F.coalesce(
                F.split(_get_spec_field("signal_strings"), ","), F.array()
            ),
            enum_labels=F.when(
                F.expr("value_type = 'enum'"),
                F.split(_get_spec_field("enum_vals"), " "),
            ),
            range_min=_get_spec_bound("range_min"),
            range_max=_get_spec_bound("range_max"),
            true_words=F.when(
                is_boolean,
                F.split(
                    F.coalesce(_get_spec_field("true_strings"), F.lit("true")), ","
                ),
            ),
            false_words=F.when(
                is_boolean,
                F.split(
                    F.coalesce(_get_spec_field("false_strings"), F.lit("false")), ","
                ),
            ),
            default_value=F.when(
                is_boolean,
                F.expr("to_json(try_variant_get(spec, '$.default')) <=> 'true'"),
            ),
        ),
    )
    return definitions.filter("value_type != 'enum' OR enum_labels IS NOT NULL")


def readings(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame, *value_types: str
) -> DataFrame:
    """Join events to their signal definitions, optionally filtered to the given value types."""
    wire_definitions = _explode_wire_names(
        definitions.filter(F.col("value_type").isin(*value_types))
        if value_types
        else definitions
    )
    if value_types:
        # Most events have other types, so filter them out before the vehicle register join can shuffle them.
        events = lookup_join(
            events,
            wire_definitions.select("wire_name"),
            ["wire_name"],
            "left_semi",
            growth=_DEFINITION_EXPANSION_FACTOR,
        )
    events_with_profile = inner_join_vehicles(events, vehicles, "profile_file")
    return lookup_join(
        events_with_profile,
        wire_definitions,
        ["profile_file", "wire_name"],
        growth=_DEFINITION_EXPANSION_FACTOR,
    )


def convert_readings(readings: DataFrame) -> DataFrame:
    """Convert each reading into the value column for its type and add a ``converted`` flag. Ranges are not checked."""
    value_type = F.col("value_type")
    conversions = {
        "number_value": F.when(value_type == "float", values.to_number("raw_value")),
        "integer_value": F.when(
            value_type == "integer", values.to_integer("raw_value")
        ).when(value_type == "enum", values.encode_label("raw_value", "enum_labels")),
        "text_value": F.when(value_type == "string", F.col("raw_value")),
        "flag_value": F.coalesce(
            values.to_boolean("raw_value", "true_words", "false_words"), "default_value"
        ),
    }
    is_converted = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in conversions))
    passthrough_columns = [
        "vehicle_id",
        "event_time",
        "signal_name",
        "value_type",
        "raw_value",
    ]
    return readings.select(
        *passthrough_columns, *named_columns(**conversions)
    ).withColumn("converted", is_converted)


def find_unsupported_wire_names(
    events: DataFrame, vehicles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Summarize events with no definition in the vehicle's profile, per vehicle and wire name, with the reason."""
    aggregations = {
        "event_count": "count(*)",
        "first_time": "min(event_time)",
        "last_time": "max(event_time)",
    }
    reason = "CASE WHEN registered IS NULL THEN 'unregistered' WHEN usable THEN 'not_in_profile' ELSE 'no_profile' END"
    event_stats = events.groupBy("vehicle_id", "wire_name").agg(
        *named_columns(**aggregations)
    )
    stats_with_profile = event_stats.join(
        vehicles.selectExpr("vehicle_id", "profile_file", "true AS registered"),
        "vehicle_id",
        "left",
    )
    supported_wire_names = _explode_wire_names(
        extract_signal_definitions(documents)
    ).select("profile_file", "wire_name")
    unsupported = lookup_join(
        stats_with_profile,
        supported_wire_names,
        ["profile_file", "wire_name"],
        "left_anti",
        growth=_DEFINITION_EXPANSION_FACTOR,
    )
    with_usable_flag = lookup_join(
        unsupported,
        _parse_profiles(documents).select("profile_file", "usable"),
        ["profile_file"],
        "left",
    )
    return with_usable_flag.select(
        "vehicle_id", "wire_name", *named_columns(reason=reason), *aggregations
    )


def compute_signal_coverage(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Count readings, and active days with and without a reading, per vehicle and signal in its profile."""
    daily_stats = materialize(
        events.groupBy(
            "vehicle_id", "wire_name", utc_date("event_time").alias("day")
        ).agg(*named_columns(events="count(*)", last_time="max(event_time)"))
    )
    active_day_counts = daily_stats.groupBy("vehicle_id").agg(
        *named_columns(active_days="count(DISTINCT day)")
    )
    signal_stats = (
        readings(daily_stats, vehicles, definitions)
        .groupBy("vehicle_id", "signal_name")
        .agg(
            *named_columns(
                readings="sum(events)",
                last_time="max(last_time)",
                days_heard="count(DISTINCT day)",
            )
        )
    )
    return (
        get_supported_signals(vehicles, definitions)
        .join(signal_stats, ["vehicle_id", "signal_name"], "left")
        .join(active_day_counts, "vehicle_id", "left")
        .fillna(0, ["readings", "days_heard", "active_days"])
        .selectExpr(
            "vehicle_id",
            "signal_name",
            "readings",
            "last_time",
            "days_heard",
            "active_days - days_heard AS days_missed",
        )
    )


def get_supported_signals(vehicles: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per ``vehicle_id`` and ``signal_name`` defined in the vehicle's profile."""
    profile_signals = definitions.select("profile_file", "signal_name")
    vehicle_signals = lookup_join(
        vehicles, profile_signals, ["profile_file"], growth=_DEFINITION_EXPANSION_FACTOR
    )
    return vehicle_signals.select("vehicle_id", "signal_name")


def _parse_profiles(documents: DataFrame) -> DataFrame:
    """Parse each document into a ``usable`` flag and the ``meta`` and ``signals`` maps, which are null if unusable."""
    profile = F.stack(
        F.lit(1), parse_json_object("profile_json", PROFILE_FIELDS)
    ).alias("profile")
    has_required_keys = " AND ".join(
        f"map_contains_key(profile.meta, '{key}')" for key in META_KEYS
    )
    return (
        documents.select("profile_file", profile)
        .withColumn(
            "usable",
            F.expr(f"({has_required_keys} AND profile.signals IS NOT NULL) IS TRUE"),
        )
        .select(
            "profile_file",
            "usable",
            *named_columns(
                meta="if(usable, profile.meta, NULL)",
                signals="if(usable, profile.signals, NULL)",
            ),
        )
    )


def _get_spec_field(key: str) -> Column:
    return F.try_variant_get("spec", f"$.{key}", "string")


def _get_spec_bound(key: str) -> Column:
    """Return a numeric signal's range bound, truncated towards zero for integer signals."""
    bound = values.to_number(_get_spec_field(key))
    value_type = F.col("value_type")
    return F.when(value_type == "float", bound).when(
        value_type == "integer", bound - bound % 1
    )


def _explode_wire_names(definitions: DataFrame) -> DataFrame:
    return definitions.withColumn(
        "wire_name", F.expr("explode(array_distinct(wire_names))")
    ).drop("wire_names")
