-- The vehicles, with NaN and infinite numbers as null.
SELECT * REPLACE (if(isfinite(tank_litres), tank_litres, NULL) AS tank_litres,
                  if(isfinite(battery_kwh), battery_kwh, NULL) AS battery_kwh,
                  if(isfinite(litres_per_100km), litres_per_100km, NULL) AS litres_per_100km)
FROM vehicles
