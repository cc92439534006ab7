-- uses: valid_events, file_manifest
WITH mentions AS (
    SELECT vehicle_id, 'events' AS place FROM raw_events
    UNION ALL BY NAME SELECT vehicle_id, 'register' AS place, fleet_id FROM vehicles
    UNION ALL BY NAME SELECT vehicle_id, 'uploads' AS place FROM file_manifest
    UNION ALL BY NAME SELECT vehicle_id, 'times' AS place, event_time FROM valid_events
)
SELECT vehicle_id, bool_or(place = 'events') AS in_events, bool_or(place = 'register') AS in_register,
       bool_or(place = 'uploads') AS in_uploads, max(fleet_id) AS fleet_id,
       count(*) FILTER (place = 'events') AS row_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM mentions
GROUP BY vehicle_id
