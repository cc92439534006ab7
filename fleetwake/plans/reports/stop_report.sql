-- uses: brackets, samples
WITH measured AS (
    SELECT b.vehicle_id, start_time, end_time, duration,
           count(*) FILTER (s.signal_name = 'ChargerType' AND value >= 2) > 0 AS charged,
           count(*) FILTER (s.signal_name = 'ChargeStatus' AND raw_value = 'ChargeComplete') > 0 AS charge_completed,
           coalesce(max(s.state_code - 1) FILTER (s.signal_name = 'ChargerType' AND value >= 2), 0)
               AS highest_charge_level,
           count(*) FILTER (s.signal_name = 'ChargeStatus' AND raw_value = 'Faulted') > 0 AS charge_fault,
           avg(value) FILTER (s.signal_name = 'Latitude') AS latitude,
           avg(value) FILTER (s.signal_name = 'Longitude') AS longitude
    FROM brackets b
    LEFT JOIN samples s
      ON s.vehicle_id = b.vehicle_id AND date_trunc('second', event_time) BETWEEN start_time AND end_time
    WHERE b.signal_name = 'IgnitionRunStatus' AND b.state_code = 1 AND end_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       latitude::DECIMAL(38, 11)::DECIMAL(38, 6) || ','
           || longitude::DECIMAL(38, 11)::DECIMAL(38, 6) AS lat_long
FROM measured
