-- uses: profile_readings
WITH judged AS (
    SELECT *, NOT list_contains(coalesce(enum_labels, ['true', 'false']), raw_value) AS invalid,
           count(*) OVER (PARTITION BY profile_file, signal_name, raw_value) AS frequency
    FROM profile_readings
    WHERE value_type IN ('enum', 'boolean')
)
SELECT profile_file, signal_name, value_type, count(*) AS readings, count(*) FILTER (invalid) AS invalid_readings,
       count(DISTINCT vehicle_id) FILTER (invalid) AS affected_vehicles,
       first(raw_value ORDER BY frequency DESC, raw_value) FILTER (invalid) AS top_invalid_value
FROM judged
GROUP BY ALL
