-- uses: valid_events
WITH starts AS (
    SELECT vehicle_id, event_time AS start_time
    FROM valid_events
    QUALIFY (lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) >= event_time - INTERVAL 600 SECOND)
            IS NOT TRUE
)
SELECT e.vehicle_id, start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(*) FILTER (wire_name = 'ignition_status') AS ignition_events
FROM valid_events e ASOF JOIN starts s ON s.vehicle_id = e.vehicle_id AND start_time <= event_time
GROUP BY ALL
