-- The events that convert, with the value of either kind also as one double.
-- uses: valid_events, signal_catalog
SELECT vehicle_id, signal_name, event_time, received_at, raw_value, state_labels,
       CASE WHEN state_labels IS NULL THEN number END AS number_value,
       CASE WHEN state_labels IS NOT NULL
            THEN coalesce(list_position(state_labels, raw_value), 0) END::BIGINT AS state_code,
       coalesce(number_value, state_code) AS value
FROM valid_events JOIN signal_catalog USING (wire_name)
WHERE state_labels IS NOT NULL OR number IS NOT NULL
