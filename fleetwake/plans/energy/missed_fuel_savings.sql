-- uses: charging_opportunities, stop_report, register, instants, electric_fuel_distance, vehicle_prices
WITH missed AS (
    SELECT o.vehicle_id, o.start_time, station_id, litres_per_100km, price,
           CASE WHEN soc.value < 0 THEN 0 WHEN soc.value > 100 THEN 100 ELSE soc.value END AS arrival_soc,
           (100 - arrival_soc) / 100 * battery_kwh AS room,
           o.duration / 60 * CASE charge_level WHEN 1 THEN 1.4 WHEN 2 THEN 6.6 WHEN 3 THEN 50 END AS supply,
           coalesce(t.fuel_km, 0) AS next_fuel_km
    FROM charging_opportunities o
    JOIN stop_report s USING (vehicle_id, start_time)
    JOIN register USING (vehicle_id)
    JOIN charging_stations USING (station_id)
    ASOF LEFT JOIN (FROM instants WHERE signal_name = 'BatterySOC') soc
      ON soc.vehicle_id = o.vehicle_id AND soc.event_time <= o.start_time
    ASOF LEFT JOIN electric_fuel_distance t ON t.vehicle_id = o.vehicle_id AND t.start_time >= s.end_time
    ASOF LEFT JOIN (FROM vehicle_prices WHERE is_fuel) f ON f.vehicle_id = o.vehicle_id AND price_from <= o.start_time
    WHERE outcome = 'missed' AND litres_per_100km > 0
)
SELECT vehicle_id, start_time, station_id, arrival_soc,
       CASE WHEN room < supply THEN room WHEN room >= supply THEN supply END AS missed_kwh, next_fuel_km,
       if(next_fuel_km < 5 * missed_kwh, next_fuel_km, 5 * missed_kwh) * litres_per_100km / 100 AS missed_litres,
       missed_litres * price AS missed_fuel_cost
FROM missed
