-- The closed ignition brackets, with a few measures, as the samples of each label alone give them.
-- uses: delivered_samples
WITH changes AS (
    SELECT report_label, vehicle_id, event_time, state_code AS ignition
    FROM delivered_samples
    WHERE signal_name = 'IgnitionRunStatus'
    QUALIFY state_code IS DISTINCT FROM
            lag(state_code) OVER (PARTITION BY report_label, vehicle_id ORDER BY event_time, state_code)
), periods AS (
    SELECT report_label, vehicle_id, ignition, event_time AS start_time,
           lead(event_time) OVER (PARTITION BY report_label, vehicle_id ORDER BY event_time, ignition) AS end_time
    FROM changes
    QUALIFY end_time IS NOT NULL
)
SELECT p.*,
       max(value) FILTER (signal_name = 'Odometer') - min(value) FILTER (signal_name = 'Odometer') AS distance,
       max(value) FILTER (signal_name = 'FuelSinceRestart') AS fuel_consumed,
       max(value) FILTER (signal_name = 'VehicleSpeed') AS speed_max,
       bool_or(signal_name = 'ChargerType' AND value >= 2) AS charged
FROM periods p
LEFT JOIN delivered_samples s
  ON s.report_label = p.report_label AND s.vehicle_id = p.vehicle_id
 AND date_trunc('second', event_time) BETWEEN start_time AND end_time
GROUP BY ALL
