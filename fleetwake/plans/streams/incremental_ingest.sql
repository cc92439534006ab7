-- uses: parsed_lines, signal_catalog
SELECT rawpath, vehicle_id, signal_name, event_time,
       CASE WHEN state_labels IS NULL THEN number END AS number_value,
       CASE WHEN state_labels IS NOT NULL
            THEN coalesce(list_position(state_labels, raw_value), 0) END::BIGINT AS state_code
FROM parsed_lines JOIN signal_catalog USING (wire_name)
WHERE reason IS NULL AND (state_labels IS NOT NULL OR number IS NOT NULL)
