-- uses: trip_periods
WITH pieces AS (
    SELECT fleet_id, vehicle_id, midnight::DATE AS use_date, greatest(start_time, midnight) AS since,
           least(end_time, midnight + INTERVAL 1 DAY) AS till
    FROM (SELECT *, unnest(generate_series(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
          FROM trip_periods)
    JOIN vehicles USING (vehicle_id)
    WHERE fleet_id IS NOT NULL AND since < till
), crowded AS (
    SELECT *, (SELECT count(*) FROM pieces o
               WHERE o.fleet_id = p.fleet_id AND o.since <= p.since AND p.since < o.till) AS present
    FROM pieces p
)
SELECT fleet_id, use_date, (SELECT count(*) FROM vehicles v WHERE v.fleet_id = c.fleet_id) AS registered_vehicles,
       count(DISTINCT vehicle_id) AS vehicles_driven, max(present) AS peak_vehicles,
       first(since ORDER BY present DESC, since) AS peak_time
FROM crowded c
GROUP BY fleet_id, use_date
