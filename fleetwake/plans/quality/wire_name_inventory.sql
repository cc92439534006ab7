-- uses: valid_events, signal_catalog
SELECT wire_name, signal_name, count(*) AS event_count, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT raw_value) AS distinct_values, count(number) AS number_events, min(number) AS min_number,
       max(number) AS max_number, max(length(raw_value)) AS max_length,
       first(raw_value ORDER BY frequency DESC, raw_value) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY wire_name, raw_value) AS frequency FROM valid_events)
LEFT JOIN signal_catalog USING (wire_name)
GROUP BY ALL
