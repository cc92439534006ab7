-- uses: stop_report, station_distances
SELECT vehicle_id, start_time, latitude, longitude, first(station_id ORDER BY metres, station_id) AS station_id,
       min(metres) AS station_metres, count(*) FILTER (metres <= 250) AS stations_250m,
       count(*) FILTER (metres <= 1000) AS stations_1000m
FROM stop_report LEFT JOIN station_distances USING (vehicle_id, start_time)
GROUP BY ALL
