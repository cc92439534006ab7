-- uses: valid_events
WITH changes AS (
    SELECT vehicle_id, event_time, raw_value
    FROM valid_events
    WHERE wire_name = 'gear_lever'
    QUALIFY raw_value IS DISTINCT FROM lag(raw_value) OVER (PARTITION BY vehicle_id ORDER BY event_time, raw_value)
), periods AS (
    SELECT vehicle_id, raw_value, event_time AS start_time,
           lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time, raw_value) AS end_time
    FROM changes
)
SELECT vehicle_id, start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY start_time DESC) AS recency_rank
FROM periods
WHERE raw_value = 'drive'
