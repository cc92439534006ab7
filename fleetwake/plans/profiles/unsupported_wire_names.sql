-- uses: valid_events, usable_profiles, profile_readings
SELECT e.vehicle_id, e.wire_name,
       CASE WHEN v.vehicle_id IS NULL THEN 'unregistered'
            WHEN p.profile_file IS NULL THEN 'no_profile'
            ELSE 'not_in_profile' END AS reason,
       count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM valid_events e
LEFT JOIN vehicles v ON v.vehicle_id = e.vehicle_id
LEFT JOIN usable_profiles p ON p.profile_file = v.profile_file
WHERE NOT EXISTS (FROM profile_readings r WHERE r.vehicle_id = e.vehicle_id AND r.wire_name = e.wire_name)
GROUP BY ALL
