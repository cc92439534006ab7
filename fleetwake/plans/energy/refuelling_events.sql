-- uses: instants, register, vehicle_prices
SELECT i.vehicle_id, event_time AS refuel_time, previous_time, previous_value AS level_before, value AS level_after,
       (value - previous_value) / 100 * tank_litres AS litres, price AS fuel_price, litres * price AS fuel_cost
FROM instants i
LEFT JOIN register v ON v.vehicle_id = i.vehicle_id
ASOF LEFT JOIN (FROM vehicle_prices WHERE is_fuel) f ON f.vehicle_id = i.vehicle_id AND price_from <= event_time
WHERE signal_name = 'FuelLevel' AND value - previous_value >= 10
