-- uses: delivered_samples, delivered_periods
WITH held AS (
    SELECT report_label, vehicle_id, count(*) AS samples, max(event_time) AS last_event_time
    FROM delivered_samples
    WHERE report_label IN ('early', 'full')
    GROUP BY ALL
)
SELECT held.*, count(*) FILTER (ignition = 3) AS trips, count(*) FILTER (ignition = 1) AS stops,
       count(*) FILTER (ignition = 1 AND charged) AS charged_stops,
       coalesce(sum(distance) FILTER (ignition = 3), 0) AS distance
FROM held LEFT JOIN delivered_periods USING (report_label, vehicle_id)
GROUP BY ALL
