-- uses: valid_events
SELECT DISTINCT vehicle_id, event_time, wire_name, raw_value FROM valid_events
