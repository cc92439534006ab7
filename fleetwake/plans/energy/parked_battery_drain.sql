-- uses: stop_report, samples, register
WITH idle AS (
    SELECT * FROM stop_report r
    WHERE NOT charged AND NOT EXISTS (
        FROM samples s
        WHERE s.vehicle_id = r.vehicle_id AND signal_name = 'ChargeStatus' AND raw_value = 'Charging'
          AND date_trunc('second', event_time) BETWEEN start_time AND end_time)
), nearest AS (
    SELECT vehicle_id, start_time, arriving, signal_name, event_time, value,
           abs(epoch_us(event_time) - epoch_us(if(arriving, start_time, end_time))) AS gap
    FROM idle JOIN samples USING (vehicle_id), (VALUES (true), (false)) sides(arriving)
    WHERE signal_name IN ('BatterySOC', 'Odometer') AND gap <= 60e6
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, start_time, arriving, signal_name ORDER BY gap, event_time, value DESC) = 1
), changes AS (
    SELECT vehicle_id, start_time, signal_name, a.value - d.value AS fall, a.event_time < d.event_time AS ordered
    FROM nearest a JOIN nearest d USING (vehicle_id, start_time, signal_name)
    WHERE a.arriving AND NOT d.arriving
), losses AS (
    SELECT vehicle_id, start_time, soc.fall AS loss
    FROM changes soc JOIN changes odometer USING (vehicle_id, start_time)
    WHERE soc.signal_name = 'BatterySOC' AND soc.ordered
      AND odometer.signal_name = 'Odometer' AND abs(odometer.fall) <= 0.5
)
SELECT vehicle_id, count(start_time) AS uncharged_stops, count(loss) AS measured_stops,
       coalesce(sum(duration) FILTER (loss IS NOT NULL), 0) / 60 AS parked_hours,
       round(coalesce(sum(loss), 0), 6) AS soc_lost, max(loss) AS largest_loss,
       soc_lost / 100 * battery_kwh AS kwh_lost, 24 * soc_lost / nullif(parked_hours, 0) AS loss_per_day
FROM register LEFT JOIN idle USING (vehicle_id) LEFT JOIN losses USING (vehicle_id, start_time)
WHERE battery_kwh > 0
GROUP BY vehicle_id, battery_kwh
