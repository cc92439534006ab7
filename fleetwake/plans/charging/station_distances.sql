-- Each stop with every station at most 5,000 metres away.
-- uses: located_stops
SELECT vehicle_id, start_time, station_id,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(c.latitude - s.latitude) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ^ 2
       ))) AS metres
FROM located_stops s
JOIN (SELECT station_id, if(abs(latitude) <= 90, latitude, NULL) AS latitude,
             if(abs(longitude) <= 180, longitude, NULL) AS longitude
      FROM charging_stations) c
  ON c.latitude BETWEEN s.latitude - 0.05 AND s.latitude + 0.05
WHERE metres <= 5000
