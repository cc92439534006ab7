-- uses: charging_sessions
WITH pieces AS (
    SELECT *, (epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(start_time, hour_start))) / 6e7 AS overlap
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
          FROM charging_sessions)
)
SELECT fleet_id, hour_start, count(*) AS sessions, count(DISTINCT vehicle_id) AS vehicle_count,
       sum(overlap) AS charging_minutes, sum(coalesce(kwh, 0) * overlap / duration) AS kwh
FROM pieces JOIN vehicles USING (vehicle_id)
WHERE overlap > 0 AND fleet_id IS NOT NULL
GROUP BY ALL
