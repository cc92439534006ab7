-- uses: trip_positions
WITH steps AS (
    SELECT vehicle_id, start_time, trace_time, row_number() OVER along AS point_no, latitude, longitude, total_signals,
           coalesce(2 * 6371000 * asin(sqrt(
               sin(radians(latitude - lag(latitude) OVER along) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER along))
                 * sin(radians(longitude - lag(longitude) OVER along) / 2) ^ 2)), 0) AS step_metres
    FROM trip_positions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW along AS (PARTITION BY vehicle_id, start_time ORDER BY trace_time)
)
SELECT *, sum(step_metres) OVER (PARTITION BY vehicle_id, start_time ORDER BY trace_time) AS route_metres FROM steps
