-- uses: gps_trace
SELECT vehicle_id, min(trace_time) AS start_time, first(latitude ORDER BY trace_time) AS start_latitude,
       first(longitude ORDER BY trace_time) AS start_longitude, max(trace_time) AS end_time,
       last(latitude ORDER BY trace_time) AS end_latitude, last(longitude ORDER BY trace_time) AS end_longitude
FROM gps_trace
GROUP BY vehicle_id
