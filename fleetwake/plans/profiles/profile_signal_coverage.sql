-- uses: valid_events, profile_signal_catalog, profile_readings
WITH heard AS (
    SELECT vehicle_id, signal_name, count(event_time) AS readings, max(event_time) AS last_time,
           count(DISTINCT event_time::DATE) AS days_heard
    FROM vehicles
    JOIN profile_signal_catalog USING (profile_file)
    LEFT JOIN profile_readings USING (vehicle_id, signal_name)
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT event_time::DATE) FROM valid_events e WHERE e.vehicle_id = heard.vehicle_id)
          - days_heard AS days_missed
FROM heard
