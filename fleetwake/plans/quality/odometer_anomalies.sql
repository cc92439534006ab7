-- uses: instants, trip_periods
WITH steps AS (
    SELECT vehicle_id, event_time, value AS odometer, value - previous_value AS step_km,
           (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS gap_seconds
    FROM instants
    WHERE signal_name = 'Odometer'
)
SELECT s.*, if(step_km < 0, 'backward', 'jump') AS anomaly_kind, t.start_time AS trip_start
FROM steps s
LEFT JOIN trip_periods t ON t.vehicle_id = s.vehicle_id AND t.start_time <= event_time AND event_time < t.end_time
WHERE step_km < 0 OR step_km > 0.5 + 250 * gap_seconds / 3600
