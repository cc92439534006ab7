-- uses: trips_and_stops
SELECT kind, vehicle_id, start_time, end_time, duration, distance, fuel_consumed, battery_soc_delta, speed_avg,
       highest_charge_level, charge_completed, charge_fault, latitude, longitude
FROM trips_and_stops
WHERE vehicle_id IN (SELECT vehicle_id FROM vehicles)
