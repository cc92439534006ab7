-- uses: profile_readings
SELECT vehicle_id, event_time, signal_name, value_type,
       CASE value_type WHEN 'float' THEN number END AS number_value,
       CASE value_type WHEN 'integer' THEN whole_number
                       WHEN 'enum' THEN coalesce(list_position(enum_labels, raw_value), 0) END AS integer_value,
       CASE value_type WHEN 'string' THEN raw_value END AS text_value,
       CASE value_type WHEN 'boolean' THEN coalesce(spoken_flag, default_value) END AS flag_value
FROM profile_readings
WHERE NOT (value_type = 'float' AND number IS NULL OR value_type = 'integer' AND whole_number IS NULL)
