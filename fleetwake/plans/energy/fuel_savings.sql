-- uses: register, electric_fuel_distance, trip_energy_cost
WITH driven AS (
    SELECT vehicle_id, start_time, electric_km AS km, fuel_price, electricity_cost AS paid,
           fuel_price + electricity_cost IS NOT NULL AS priced
    FROM electric_fuel_distance JOIN trip_energy_cost USING (vehicle_id, start_time)
)
SELECT vehicle_id, count(start_time) AS trips, coalesce(sum(km), 0) AS electric_km,
       coalesce(sum(km * litres_per_100km / 100), 0) AS saved_litres, count(*) FILTER (priced) AS priced_trips,
       coalesce(sum(km * litres_per_100km / 100 * fuel_price) FILTER (priced), 0) AS avoided_fuel_cost,
       coalesce(sum(paid) FILTER (priced), 0) AS electricity_cost, avoided_fuel_cost - electricity_cost AS net_savings
FROM register LEFT JOIN driven USING (vehicle_id)
WHERE battery_kwh > 0 AND litres_per_100km > 0
GROUP BY vehicle_id
