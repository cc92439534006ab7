-- uses: brackets, samples
WITH pairs AS (
    SELECT b.vehicle_id, b.state_code, start_time, end_time, s.signal_name, number_value,
           date_trunc('second', event_time) >= start_time AS inside, event_time < end_time AS exactly_inside
    FROM brackets b
    JOIN samples s
      ON s.vehicle_id = b.vehicle_id AND event_time >= start_time AND date_trunc('second', event_time) <= end_time
    WHERE b.signal_name = 'EngineStatus' AND number_value IS NOT NULL
)
SELECT vehicle_id, state_code, start_time, end_time, signal_name, count(*) FILTER (inside) AS samples,
       min(number_value) FILTER (inside) AS min_value, max(number_value) FILTER (inside) AS max_value,
       avg(number_value) FILTER (inside) AS avg_value, count(*) FILTER (exactly_inside) AS exact_samples
FROM pairs
GROUP BY ALL
HAVING bool_or(inside)
