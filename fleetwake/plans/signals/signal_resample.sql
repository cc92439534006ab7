-- uses: samples
SELECT vehicle_id, signal_name, date_trunc('minute', event_time + INTERVAL 30 SECOND) AS bucket_time,
       avg(value) AS avg_value, count(*) AS total_signals
FROM samples
WHERE number_value IS NOT NULL
GROUP BY ALL
