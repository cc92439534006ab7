-- The state samples, numbered in their series, each with the code before it.
-- uses: samples
WITH numbered AS (
    SELECT vehicle_id, signal_name, event_time, state_code,
           row_number() OVER (PARTITION BY vehicle_id, signal_name ORDER BY event_time, state_code) AS row_num
    FROM samples
    WHERE state_code IS NOT NULL
)
SELECT n.*, p.state_code AS previous_code
FROM numbered n
LEFT JOIN numbered p ON p.vehicle_id = n.vehicle_id AND p.signal_name = n.signal_name AND p.row_num = n.row_num - 1
