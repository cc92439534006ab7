-- uses: samples
SELECT vehicle_id, time_bucket(INTERVAL 10 SECOND, event_time + INTERVAL 5 SECOND) AS trace_time,
       avg(value) FILTER (signal_name = 'Latitude') AS latitude,
       avg(value) FILTER (signal_name = 'Longitude') AS longitude, count(*) AS total_signals
FROM samples
WHERE signal_name IN ('Latitude', 'Longitude')
GROUP BY ALL
HAVING count(DISTINCT signal_name) = 2
