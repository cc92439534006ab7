-- uses: instants, trip_periods
WITH spacing AS (
    SELECT vehicle_id, signal_name,
           (epoch_us(event_time)
            - epoch_us(lag(event_time) OVER (PARTITION BY vehicle_id, start_time, signal_name ORDER BY event_time))
           ) / 1e6 AS gap
    FROM trip_periods JOIN instants USING (vehicle_id)
    WHERE start_time <= event_time AND event_time < end_time
)
SELECT vehicle_id, signal_name, count(*) AS gaps, min(gap) AS min_gap, median(gap) AS median_gap, max(gap) AS max_gap,
       count(*) FILTER (gap > 120) AS dropouts
FROM spacing
WHERE gap IS NOT NULL
GROUP BY ALL
