-- Every bracket of the state signals, with the code that follows it and its length in minutes.
-- uses: numbered_states
SELECT vehicle_id, signal_name, state_code, event_time AS start_time, lead(event_time) OVER series AS end_time,
       lead(state_code) OVER series AS next_code, (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS duration
FROM numbered_states
WHERE state_code IS DISTINCT FROM previous_code
WINDOW series AS (PARTITION BY vehicle_id, signal_name ORDER BY row_num)
