-- uses: trip_periods, trip_samples, instants, register
WITH steps AS (
    SELECT vehicle_id, start_time, event_time,
           greatest(lead(value) OVER (PARTITION BY vehicle_id, start_time ORDER BY event_time, value) - value, 0) AS km
    FROM trip_samples
    WHERE signal_name = 'Odometer'
), classed AS (
    SELECT s.*, CASE WHEN e.value IN (2, 3, 4, 6) THEN 'fuel'
                     WHEN e.value IN (1, 5) OR battery_kwh > 0 AND coalesce(tank_litres, 0) = 0 THEN 'electric'
                     ELSE 'unknown' END AS energy
    FROM steps s
    ASOF LEFT JOIN (SELECT * FROM instants WHERE signal_name = 'EngineStatus' AND value > 0) e
      ON e.vehicle_id = s.vehicle_id AND e.event_time <= s.event_time
    LEFT JOIN register v ON v.vehicle_id = s.vehicle_id
)
SELECT vehicle_id, start_time, coalesce(sum(km) FILTER (energy = 'electric'), 0) AS electric_km,
       coalesce(sum(km) FILTER (energy = 'fuel'), 0) AS fuel_km,
       coalesce(sum(km) FILTER (energy = 'unknown'), 0) AS unknown_km,
       electric_km / nullif(electric_km + fuel_km, 0) AS electric_share
FROM trip_periods LEFT JOIN classed USING (vehicle_id, start_time)
GROUP BY vehicle_id, start_time
