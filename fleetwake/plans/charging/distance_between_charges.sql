-- uses: trip_report, stop_report, register
WITH numbered AS (
    SELECT t.*,
           (SELECT count(*) FROM stop_report s
            WHERE s.vehicle_id = t.vehicle_id AND charged AND s.start_time <= t.start_time) AS cycle_no,
           (SELECT count(*) FROM stop_report s WHERE s.vehicle_id = t.vehicle_id AND charged) AS charges
    FROM trip_report t JOIN register USING (vehicle_id)
    WHERE battery_kwh > 0
)
SELECT vehicle_id, cycle_no, count(*) AS trips, min(start_time) AS first_start, max(end_time) AS last_end,
       coalesce(sum(distance), 0) AS distance, coalesce(sum(fuel_consumed), 0) AS fuel_consumed,
       min(battery_soc_min) AS lowest_soc, charges > cycle_no AS recharged
FROM numbered
GROUP BY vehicle_id, cycle_no, charges
