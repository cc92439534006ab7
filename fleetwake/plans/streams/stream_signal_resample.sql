-- uses: samples
SELECT vehicle_id, signal_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS total_signals
FROM samples
WHERE number_value IS NOT NULL
GROUP BY ALL
