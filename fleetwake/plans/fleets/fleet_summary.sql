-- uses: trips_and_stops
WITH levels AS (
    SELECT *, unnest(['week', 'vehicle', 'fleet', 'total']) AS summary_level
    FROM trips_and_stops LEFT JOIN vehicles USING (vehicle_id)
)
SELECT summary_level, if(summary_level = 'total', NULL, l.fleet_id) AS fleet_id,
       if(summary_level IN ('week', 'vehicle'), l.vehicle_id, NULL) AS vehicle_id,
       if(summary_level = 'week', date_trunc('week', start_time)::DATE, NULL) AS week_start,
       count(DISTINCT l.vehicle_id) AS vehicle_count, count(*) FILTER (kind = 'trip') AS trips,
       count(*) FILTER (kind = 'stop') AS stops, count(*) FILTER (charged) AS charged_stops,
       count(*) FILTER (charge_fault) AS fault_stops, coalesce(sum(distance), 0) AS distance,
       coalesce(sum(fuel_consumed), 0) AS fuel_consumed,
       coalesce(sum(duration) FILTER (kind = 'trip'), 0) AS driving_minutes,
       coalesce(sum(duration) FILTER (kind = 'stop'), 0) AS parked_minutes
FROM levels l
GROUP BY 1, 2, 3, 4
