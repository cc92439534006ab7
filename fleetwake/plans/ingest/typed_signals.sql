-- uses: samples
SELECT vehicle_id, signal_name, event_time, number_value, state_code FROM samples
