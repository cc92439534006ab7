-- The closed ignition brackets of run.
-- uses: brackets
SELECT vehicle_id, start_time, end_time, duration
FROM brackets
WHERE signal_name = 'IgnitionRunStatus' AND state_code = 3 AND end_time IS NOT NULL
