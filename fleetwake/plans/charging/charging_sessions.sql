-- uses: brackets, samples, instants, register
WITH sessions AS (
    SELECT b.vehicle_id, start_time, end_time, duration,
           CASE next_code WHEN 5 THEN 'complete' WHEN 6 THEN 'fault' ELSE 'interrupted' END AS outcome,
           first(value ORDER BY event_time, value) AS soc_start, last(value ORDER BY event_time, value) AS soc_end
    FROM brackets b
    LEFT JOIN samples s
      ON s.vehicle_id = b.vehicle_id AND s.signal_name = 'BatterySOC'
     AND date_trunc('second', event_time) BETWEEN start_time AND end_time
    WHERE b.signal_name = 'ChargeStatus' AND b.state_code = 4 AND end_time IS NOT NULL
    GROUP BY ALL
)
SELECT s.vehicle_id, start_time, end_time, duration, outcome,
       CASE c.value WHEN 2 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 3 ELSE 0 END::BIGINT AS charge_level, soc_start, soc_end,
       (greatest(soc_end, soc_start) - soc_start) / 100 * battery_kwh AS kwh
FROM sessions s
LEFT JOIN register USING (vehicle_id)
ASOF LEFT JOIN (FROM instants WHERE signal_name = 'ChargerType') c
  ON c.vehicle_id = s.vehicle_id AND c.event_time <= start_time
