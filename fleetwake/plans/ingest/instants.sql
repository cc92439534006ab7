-- The highest value of each signal at each instant, with the instant before.
-- uses: samples
SELECT *, lag(event_time) OVER series AS previous_time, lag(value) OVER series AS previous_value
FROM (SELECT vehicle_id, signal_name, event_time, max(value) AS value FROM samples GROUP BY ALL)
WINDOW series AS (PARTITION BY vehicle_id, signal_name ORDER BY event_time)
