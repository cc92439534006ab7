-- uses: samples
SELECT vehicle_id, signal_name, event_time, number_value, state_code, if(state_code > 0, raw_value, NULL) AS state_label
FROM samples
QUALIFY row_number() OVER (PARTITION BY vehicle_id, signal_name ORDER BY event_time DESC, value DESC) = 1
