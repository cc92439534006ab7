-- uses: samples
WITH reported AS (
    SELECT vehicle_id, event_time::DATE AS reported_on, first(value ORDER BY event_time, value) AS opening,
           last(value ORDER BY event_time, value) AS odometer, count(*) AS readings
    FROM samples
    WHERE signal_name = 'Odometer'
    GROUP BY ALL
), calendar AS (
    SELECT vehicle_id, unnest(generate_series(min(reported_on), max(reported_on), INTERVAL 1 DAY))::DATE AS travel_date
    FROM reported
    GROUP BY vehicle_id
), days AS (
    SELECT c.*, odometer, greatest(odometer - coalesce(lag(odometer) OVER by_date, opening), 0) AS distance,
           if(reported_on = travel_date, readings, 0) AS samples
    FROM calendar c ASOF JOIN reported r ON r.vehicle_id = c.vehicle_id AND reported_on <= travel_date
    WINDOW by_date AS (PARTITION BY c.vehicle_id ORDER BY travel_date)
)
SELECT *, sum(distance) OVER (by_date ROWS 6 PRECEDING) AS week_distance, sum(distance) OVER by_date AS total_distance
FROM days
WINDOW by_date AS (PARTITION BY vehicle_id ORDER BY travel_date)
