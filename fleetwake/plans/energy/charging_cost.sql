-- uses: stop_report, samples, register, stop_stations, vehicle_prices
WITH charges AS (
    SELECT *, (SELECT max(value) - min(value)
               FROM samples b
               WHERE b.vehicle_id = s.vehicle_id AND signal_name = 'BatterySOC'
                 AND date_trunc('second', event_time) BETWEEN s.start_time AND s.end_time) AS spread
    FROM stop_report s
    WHERE charged
)
SELECT s.vehicle_id, s.start_time, highest_charge_level, spread / 100 * battery_kwh AS kwh, station_id,
       if(isfinite(price_per_kwh), price_per_kwh, price) AS unit_price,
       CASE WHEN isfinite(price_per_kwh) THEN 'station'
            WHEN price IS NOT NULL THEN 'zone' ELSE 'none' END AS price_source,
       kwh * unit_price AS charge_cost
FROM charges s
LEFT JOIN register USING (vehicle_id)
LEFT JOIN stop_stations USING (vehicle_id, start_time)
LEFT JOIN charging_stations USING (station_id)
ASOF LEFT JOIN (FROM vehicle_prices WHERE is_electricity) e
  ON e.vehicle_id = s.vehicle_id AND price_from <= s.start_time
