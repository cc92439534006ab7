-- uses: brackets
SELECT vehicle_id, signal_name, state_code, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_seconds
FROM brackets
