-- uses: trip_report, profile_scan
SELECT profile_file, make, model, vehicle_type, count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS trips,
       quantile_cont(distance, 0.5) AS median_distance, quantile_cont(distance, 0.95) AS p95_distance,
       100 * sum(fuel_consumed) FILTER (distance IS NOT NULL)
           / nullif(sum(distance) FILTER (fuel_consumed IS NOT NULL), 0) AS litres_per_100km,
       count(*) FILTER (fuel_consumed = 0) AS fuel_free_trips
FROM trip_report JOIN vehicles USING (vehicle_id) JOIN profile_scan USING (profile_file)
WHERE usable
GROUP BY ALL
