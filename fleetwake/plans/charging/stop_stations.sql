-- The nearest station at most 250 metres from each stop that has one.
-- uses: station_distances
SELECT vehicle_id, start_time, first(station_id ORDER BY metres, station_id) AS station_id
FROM station_distances
WHERE metres <= 250
GROUP BY ALL
