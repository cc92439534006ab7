-- uses: samples
WITH changes AS (
    SELECT vehicle_id, event_time, state_code
    FROM samples
    WHERE signal_name = 'IgnitionRunStatus'
      AND event_time BETWEEN TIMESTAMP '2024-02-20 12:00:00' AND TIMESTAMP '2024-03-01 12:00:00'
    QUALIFY state_code IS DISTINCT FROM lag(state_code) OVER (PARTITION BY vehicle_id ORDER BY event_time, state_code)
)
SELECT vehicle_id, event_time AS start_time,
       lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time, state_code) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds
FROM changes
QUALIFY state_code = 3
