-- uses: profile_readings
SELECT vehicle_id, event_time, signal_name, raw_value,
       len(regexp_extract_all(raw_value, '[^A-Za-z0-9 _+.,-]')) AS bad_characters,
       raw_value != '' AND bad_characters = 0 AS is_valid
FROM profile_readings
WHERE value_type = 'string'
