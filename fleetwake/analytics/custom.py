"""User-defined signals with custom schemas and parsing, conversion and validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.functions.values import to_number

ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class CustomSignal:
    """A signal whose value columns are defined by ``schema``, a DDL string.

    Each rule is a column transform, so both built-in functions and pandas UDFs are supported. ``parse``
    receives the raw text; ``convert`` and ``validate`` receive its output. ``convert`` returns the value,
    as a struct in schema order if there are multiple columns. ``parse`` and ``convert`` default to
    no-ops, and all values are valid if ``validate`` is omitted.
    """

    name: str
    wire_names: tuple[str, ...]
    schema: str = "value string"
    parse: ColumnTransform | None = None
    convert: ColumnTransform | None = None
    validate: ColumnTransform | None = None

    def apply(self, events: DataFrame) -> DataFrame:
        """Return this signal's events with their value columns and ``is_valid``. Invalid rows are retained."""
        signal_events = events.where(F.col("wire_name").isin(*self.wire_names))
        parsed = signal_events.withColumn(
            "_parsed",
            self.parse(F.col("raw_value")) if self.parse else F.col("raw_value"),
        )
        validated = parsed.withColumns(
            {
                "_value": (
                    self.convert(F.col("_parsed")) if self.convert else F.col("_parsed")
                ),
                "is_valid": (
                    F.coalesce(self.validate(F.col("_parsed")), F.lit(False))
                    if self.validate
                    else F.lit(True)
                ),
            }
        )
        is_struct = isinstance(validated.schema["_value"].dataType, StructType)
        typed_value = (F.col("_value") if is_struct else F.struct("_value")).try_cast(
            StructType.fromDDL(self.schema)
        )
        return validated.withColumn("_value", typed_value).select(
            "vehicle_id", "event_time", "raw_value", "_value.*", "is_valid"
        )


_WHEELS = ("front_left", "front_right", "rear_left", "rear_right")
_KILOPASCALS_PER_BAR = 100
_VALID_KILOPASCAL_RANGE = (100, 450)


def _parse_tyre_pressures(text: Column) -> Column:
    pressures = F.transform(F.split(text, ";"), lambda token: to_number(token))
    return F.when(
        (F.size(pressures) == len(_WHEELS))
        & F.forall(pressures, lambda value: value.isNotNull()),
        pressures,
    )


# Four readings in kilopascals, such as "226;228;252;242", stored in bar.
TYRE_PRESSURES = CustomSignal(
    name="TyrePressures",
    wire_names=("tyre_pressures",),
    schema=", ".join(f"{wheel} double" for wheel in _WHEELS),
    parse=_parse_tyre_pressures,
    convert=lambda pressures: F.struct(
        *(pressures[i] / _KILOPASCALS_PER_BAR for i in range(len(_WHEELS)))
    ),
    validate=lambda pressures: F.forall(
        pressures, lambda value: value.between(*_VALID_KILOPASCAL_RANGE)
    ),
)
