-- uses: trips_and_stops
SELECT kind, vehicle_id, start_time, end_time, distance, speed_max, highest_charge_level FROM trips_and_stops
