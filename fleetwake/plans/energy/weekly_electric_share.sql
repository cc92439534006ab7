-- uses: electric_fuel_distance
SELECT fleet_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS trips,
       count(*) FILTER (t.electric_km > 0 AND t.fuel_km = 0) AS all_electric_trips,
       sum(t.electric_km) AS electric_km, sum(t.fuel_km) AS fuel_km, sum(t.unknown_km) AS unknown_km,
       sum(t.electric_km) / nullif(sum(t.electric_km + t.fuel_km), 0) AS electric_share
FROM electric_fuel_distance t JOIN vehicles USING (vehicle_id)
WHERE fleet_id IS NOT NULL
GROUP BY ALL
