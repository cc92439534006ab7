-- uses: valid_events
SELECT f.vehicle_id, f.event_time AS fault_time, fleet_id, min(c.event_time) AS resumed_time
FROM valid_events f
LEFT JOIN vehicles v ON v.vehicle_id = f.vehicle_id
LEFT JOIN valid_events c
  ON c.vehicle_id = f.vehicle_id AND c.wire_name = f.wire_name AND c.raw_value = 'Charging'
 AND c.event_time > f.event_time AND c.event_time <= f.event_time + INTERVAL 1 DAY
WHERE f.wire_name = 'charge_ready_status' AND f.raw_value = 'Faulted'
GROUP BY ALL
