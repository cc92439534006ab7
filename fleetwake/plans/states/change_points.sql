-- uses: numbered_states
SELECT vehicle_id, signal_name, row_num, epoch_us(event_time) // 1000000 AS epoch_seconds, state_code, previous_code
FROM numbered_states
WHERE state_code IS DISTINCT FROM previous_code
