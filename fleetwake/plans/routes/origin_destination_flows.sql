-- uses: trip_report
WITH flows AS (
    SELECT floor(100 * start_latitude + 1e-9)::BIGINT AS from_cell_lat,
           floor(100 * start_longitude + 1e-9)::BIGINT AS from_cell_lon,
           floor(100 * end_latitude + 1e-9)::BIGINT AS to_cell_lat,
           floor(100 * end_longitude + 1e-9)::BIGINT AS to_cell_lon,
           count(*) AS trips, count(DISTINCT vehicle_id) AS vehicle_count, avg(duration) AS avg_duration,
           avg(distance) AS avg_distance
    FROM trip_report
    WHERE abs(start_latitude) <= 90 AND abs(start_longitude) <= 180
      AND abs(end_latitude) <= 90 AND abs(end_longitude) <= 180
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY from_cell_lat, from_cell_lon) AS origin_share FROM flows
