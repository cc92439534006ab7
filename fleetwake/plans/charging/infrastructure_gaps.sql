-- uses: charging_opportunities, located_stops
WITH cells AS (
    SELECT cell_lat, cell_lon, count(*) FILTER (outcome = 'no_station') AS no_station_stops,
           count(*) FILTER (outcome = 'station_fault') AS station_fault_stops,
           count(DISTINCT vehicle_id) AS vehicle_count, sum(s.duration) / 60 AS parked_hours
    FROM charging_opportunities JOIN located_stops s USING (vehicle_id, start_time)
    WHERE outcome IN ('no_station', 'station_fault')
    GROUP BY ALL
)
SELECT *, if(station_fault_stops > no_station_stops, 'repair', 'build') AS advice,
       row_number() OVER (ORDER BY no_station_stops + station_fault_stops DESC, vehicle_count DESC, cell_lat, cell_lon)
           AS need_rank
FROM cells
