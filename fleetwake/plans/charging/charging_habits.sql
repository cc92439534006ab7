-- uses: register, stop_report, home_bases
WITH judged AS (
    SELECT s.*, abs(s.latitude) <= 90 AND abs(s.longitude) <= 180 AND 2 * 6371000 * asin(least(1, sqrt(abs(
               sin(radians(h.latitude - s.latitude) / 2) ^ 2
               + cos(radians(h.latitude)) * cos(radians(s.latitude)) * sin(radians(h.longitude - s.longitude) / 2) ^ 2
           )))) > 500 AS away
    FROM stop_report s LEFT JOIN home_bases h USING (vehicle_id)
)
SELECT vehicle_id, count(start_time) AS stops, count(*) FILTER (charged) AS charged_stops,
       count(*) FILTER (highest_charge_level = 1) AS level1_stops,
       count(*) FILTER (highest_charge_level = 2) AS level2_stops,
       count(*) FILTER (highest_charge_level = 3) AS level3_stops,
       count(*) FILTER (charge_completed) AS completed_stops, count(*) FILTER (charge_fault) AS fault_stops,
       count(*) FILTER (away) AS away_stops, count(*) FILTER (away AND charged) AS away_charged_stops,
       charged_stops / nullif(stops, 0) AS charge_share, max(start_time) FILTER (charged) AS last_charge_start
FROM register LEFT JOIN judged USING (vehicle_id)
WHERE battery_kwh > 0
GROUP BY vehicle_id
