-- uses: samples
SELECT vehicle_id, signal_name, event_time::DATE AS event_date, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, max(value) - min(value) AS delta_value, sum(value) AS sum_value,
       avg(value) AS avg_value, stddev_pop(value) AS pop_stddev, stddev_samp(value) AS samp_stddev
FROM samples
WHERE number_value IS NOT NULL
GROUP BY ALL
