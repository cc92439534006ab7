"""Generate charging fault alerts, including the time at which charging resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics.samples import build_typed_samples, filter_valid_events
from fleetwake.analytics.vehicles import with_vehicle_columns
from fleetwake.catalog import CHARGE_STATUS
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table
from fleetwake.sources.folders import Folder
from fleetwake.streaming.base import TableStream

_FAULTED = CHARGE_STATUS.code("Faulted")
_CHARGING = CHARGE_STATUS.code("Charging")
_STATE_READING_SCHEMA = "vehicle_id string, event_time timestamp, state_code bigint"
_ALERT_SCHEMA = (
    "vehicle_id string, fault_time timestamp, fleet_id bigint, resumed_time timestamp"
)


class ChargeFaultStream(TableStream):
    """Emits one alert per fault with the first Charging reading in the next 24 hours, regardless of arrival order.

    Late data can only move ``resumed_time`` earlier. Each batch therefore appends alerts for the affected vehicles
    and days, and reads take the minimum ``resumed_time``, so stored alerts never need to be rewritten.
    """

    def __init__(
        self, spark: SparkSession, location: str | Folder, vehicles: DataFrame
    ) -> None:
        super().__init__(spark, location)
        self._vehicles = vehicles
        self.marks = self._table(
            "marks", _STATE_READING_SCHEMA, period_number("event_time", DAY)
        )
        self.table = self._table(
            "alerts", _ALERT_SCHEMA, period_number("fault_time", DAY), _merge_alerts
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        states_df = build_typed_samples(filter_valid_events(source_df), [CHARGE_STATUS])
        return states_df.filter(F.col("state_code").isin(_FAULTED, _CHARGING)).select(
            "vehicle_id", "event_time", "state_code"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_states_df = write_scratch_table(batch_df.distinct())
        self.marks.append(new_states_df, batch_id)
        states_df = self._marks_around(new_states_df)
        faults_df, charging_df = (
            states_df.filter(F.col("state_code") == code)
            for code in (_FAULTED, _CHARGING)
        )
        self.table.append(self._alerts(faults_df, charging_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _marks_around(self, new_states_df: DataFrame) -> DataFrame:
        """Return all stored state readings that could match a new one: same vehicle, same or adjacent day."""
        day = period_number("event_time", DAY)
        keys_df = new_states_df.select(
            "vehicle_id", F.explode(F.sequence(day - 1, day + 1)).alias("day")
        ).distinct()
        days = {
            str(int(batch_day) + offset)
            for batch_day in self.marks.partitions_of(new_states_df)
            for offset in (-1, 0, 1)
        }
        stored_df = self.marks.read(days.__contains__).withColumn("day", day)
        return (
            lookup_join(
                stored_df, keys_df, ["vehicle_id", "day"], "left_semi", growth=3
            )
            .drop("day")
            .distinct()
        )

    def _alerts(self, faults_df: DataFrame, charging_df: DataFrame) -> DataFrame:
        lookup_time = "timestamp_micros(unix_micros(event_time) + 1)"
        resume_lookup = Lookup(charging_df, "event_time", "event_time", forward=True)
        joined_df = asof_join(
            faults_df, ["vehicle_id"], lookup_time, resumed=resume_lookup
        )
        within_day = micros_between("event_time", "resumed") <= DAY * MICROS_PER_SECOND
        alert_cols = named_columns(
            fault_time="event_time",
            fleet_id="fleet_id",
            resumed_time=F.when(within_day, F.col("resumed")),
        )
        return with_vehicle_columns(joined_df, self._vehicles, "fleet_id").select(
            "vehicle_id", *alert_cols
        )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return merge_partial_aggregates(
        alerts, ["vehicle_id", "fault_time"], {"fleet_id": "max", "resumed_time": "min"}
    )
