-- uses: stop_report, register, station_distances, station_outages
WITH nearby AS (
    SELECT *, NOT EXISTS (FROM station_outages o
                          WHERE o.station_id = d.station_id AND o.start_time <= d.start_time
                            AND (o.end_time IS NULL OR d.start_time < o.end_time)) AS works
    FROM station_distances d
    WHERE metres <= 250
)
SELECT vehicle_id, start_time, duration, count(station_id) AS nearby_stations,
       count(*) FILTER (works) AS working_stations,
       first(station_id ORDER BY metres, station_id) FILTER (works) AS station_id,
       CASE WHEN charged THEN 'charged'
            WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'no_position'
            WHEN working_stations > 0 THEN 'missed'
            WHEN nearby_stations > 0 THEN 'station_fault'
            ELSE 'no_station' END AS outcome
FROM stop_report JOIN register USING (vehicle_id) LEFT JOIN nearby USING (vehicle_id, start_time)
WHERE battery_kwh > 0
GROUP BY vehicle_id, start_time, duration, charged, latitude, longitude
