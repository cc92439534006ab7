-- uses: profile_readings
SELECT vehicle_id, signal_name, count(*) FILTER (flag) AS true_readings, count(*) FILTER (NOT flag) AS false_readings,
       count(*) - count(spoken_flag) AS defaulted_readings, last(flag ORDER BY event_time, flag) AS last_flag
FROM (SELECT *, coalesce(spoken_flag, default_value) AS flag FROM profile_readings WHERE value_type = 'boolean')
GROUP BY ALL
