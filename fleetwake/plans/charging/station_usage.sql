-- uses: stop_report, stop_stations
WITH visits AS (
    SELECT * FROM stop_report JOIN stop_stations USING (vehicle_id, start_time) WHERE charged
), crowded AS (
    SELECT *, (SELECT count(*) FROM visits o
               WHERE o.station_id = v.station_id
                 AND o.start_time <= v.start_time AND v.start_time < o.end_time) AS present
    FROM visits v
)
SELECT station_id, count(vehicle_id) AS charged_stops, count(DISTINCT vehicle_id) AS vehicle_count,
       count(*) FILTER (charge_fault) AS fault_stops, coalesce(sum(duration) / 60, 0) AS occupied_hours,
       coalesce(max(present), 0) AS peak_vehicles, peak_vehicles > plug_count AS over_capacity
FROM charging_stations LEFT JOIN crowded USING (station_id)
GROUP BY station_id, plug_count
