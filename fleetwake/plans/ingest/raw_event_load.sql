-- uses: parsed_lines
SELECT vehicle_id, event_time, wire_name, raw_value, number AS number_value,
       CASE WHEN number IS NULL AND NOT regexp_matches(raw_value, '^[{\[]') THEN raw_value END AS text_value
FROM parsed_lines
WHERE reason IS NULL
