-- uses: instants
WITH held AS (
    SELECT *, lead(event_time, 1, event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS next_time,
           least((epoch_us(next_time) - epoch_us(event_time)) / 1e6, 60) AS hold
    FROM instants
    WHERE signal_name = 'VehicleSpeed'
)
SELECT vehicle_id, band_id, band_name, sum(hold) AS held_seconds, sum(value * hold) / 3600 AS distance_km,
       sum(value * hold) / nullif(sum(hold), 0) AS avg_speed
FROM held JOIN value_bands USING (signal_name)
WHERE value BETWEEN min_value AND max_value AND isfinite(min_value) AND isfinite(max_value)
GROUP BY ALL
