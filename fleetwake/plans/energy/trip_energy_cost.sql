-- uses: trip_report, register, vehicle_prices
SELECT t.vehicle_id, start_time, distance, fuel_consumed AS fuel_litres,
       battery_soc_delta / 100 * battery_kwh AS electric_kwh, f.price AS fuel_price, e.price AS electricity_price,
       fuel_litres * fuel_price AS fuel_cost, electric_kwh * electricity_price AS electricity_cost,
       list_sum([fuel_cost, electricity_cost]) AS known_cost, known_cost / nullif(distance, 0) AS cost_per_km
FROM trip_report t
LEFT JOIN register v ON v.vehicle_id = t.vehicle_id
ASOF LEFT JOIN (FROM vehicle_prices WHERE is_fuel) f
  ON f.vehicle_id = t.vehicle_id AND f.price_from <= start_time
ASOF LEFT JOIN (FROM vehicle_prices WHERE is_electricity) e
  ON e.vehicle_id = t.vehicle_id AND e.price_from <= start_time
