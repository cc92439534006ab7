-- uses: instants, signal_catalog
WITH wanted AS (
    SELECT vehicle_id, event_time, unnest((SELECT list(DISTINCT signal_name) FROM signal_catalog)) AS name
    FROM instants
    WHERE signal_name = 'VehicleSpeed'
), found AS (
    SELECT w.*, i.value, if(i.event_time >= w.event_time - INTERVAL 60 SECOND, i.value, NULL) AS recent
    FROM wanted w
    ASOF JOIN instants i ON i.vehicle_id = w.vehicle_id AND i.signal_name = w.name AND i.event_time <= w.event_time
)
SELECT vehicle_id, event_time,
       max(recent) FILTER (name = 'VehicleSpeed') AS vehicle_speed,
       max(recent) FILTER (name = 'EngineSpeed') AS engine_speed,
       max(recent) FILTER (name = 'Odometer') AS odometer,
       max(recent) FILTER (name = 'FuelLevel') AS fuel_level,
       max(recent) FILTER (name = 'BatterySOC') AS battery_soc,
       max(recent) FILTER (name = 'Latitude') AS latitude,
       max(recent) FILTER (name = 'Longitude') AS longitude,
       max(value) FILTER (name = 'IgnitionRunStatus')::BIGINT AS ignition_code,
       max(value) FILTER (name = 'EngineStatus')::BIGINT AS engine_code
FROM found
GROUP BY ALL
