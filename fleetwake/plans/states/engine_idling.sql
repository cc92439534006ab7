-- uses: instants, engine_runs
WITH standstills AS (
    SELECT vehicle_id, event_time AS start_time,
           lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS end_time
    FROM instants
    WHERE signal_name = 'VehicleSpeed' AND (value < 1) IS DISTINCT FROM (previous_value < 1)
    QUALIFY value < 1
), shared AS (
    SELECT vehicle_id, greatest(s.start_time, r.start_time) AS start_time, least(s.end_time, r.end_time) AS end_time,
           r.start_time AS run_start
    FROM standstills s JOIN engine_runs r USING (vehicle_id)
    WHERE s.start_time < r.end_time AND r.start_time < s.end_time
)
SELECT vehicle_id, start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS idle_seconds, run_start
FROM shared
