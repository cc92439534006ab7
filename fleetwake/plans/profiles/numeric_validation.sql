-- uses: profile_readings
SELECT vehicle_id, event_time, signal_name, raw_value, range_min, range_max,
       CASE WHEN value IS NULL THEN 'wrong_type' WHEN value < range_min THEN 'below_min' ELSE 'above_max' END AS reason
FROM (SELECT *, if(value_type = 'float', number, whole_number) AS value FROM profile_readings)
WHERE value_type IN ('integer', 'float') AND (value IS NULL OR value < range_min OR value > range_max)
