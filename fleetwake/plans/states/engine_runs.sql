-- uses: instants, trip_periods
WITH switches AS (
    SELECT vehicle_id, event_time, value, value IN (2, 3, 4, 6) AS running
    FROM instants
    WHERE signal_name = 'EngineStatus' AND value > 0
    QUALIFY running IS DISTINCT FROM lag(running) OVER (PARTITION BY vehicle_id ORDER BY event_time)
), runs AS (
    SELECT vehicle_id, event_time AS start_time,
           lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS end_time, value = 6 AS cold_start
    FROM switches
    QUALIFY running
)
SELECT r.*,
       (epoch_us(r.start_time) - epoch_us(lag(r.end_time) OVER (PARTITION BY r.vehicle_id ORDER BY r.start_time))) / 6e7
           AS rest_minutes,
       soc.value AS start_soc, t.start_time AS trip_start
FROM runs r
ASOF LEFT JOIN (SELECT * FROM instants WHERE signal_name = 'BatterySOC') soc
  ON soc.vehicle_id = r.vehicle_id AND soc.event_time <= r.start_time
LEFT JOIN trip_periods t ON t.vehicle_id = r.vehicle_id AND t.start_time <= r.start_time AND r.start_time < t.end_time
