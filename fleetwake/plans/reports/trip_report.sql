-- uses: trip_periods, trip_samples, trip_positions
WITH per_signal AS (
    SELECT vehicle_id, start_time, signal_name, min(value) AS low, max(value) AS high, avg(value) AS mean
    FROM trip_samples
    GROUP BY ALL
), measures AS (
    SELECT vehicle_id, start_time,
           max(high) FILTER (signal_name = 'FuelSinceRestart') AS fuel_consumed,
           max(high - low) FILTER (signal_name = 'FuelLevel') AS tank_consumed,
           max(high) FILTER (signal_name = 'BatterySOC') AS battery_soc_max,
           max(low) FILTER (signal_name = 'BatterySOC') AS battery_soc_min,
           max(high - low) FILTER (signal_name = 'BatterySOC') AS battery_soc_delta,
           max(high - low) FILTER (signal_name = 'Odometer') AS distance,
           max(high) FILTER (signal_name = 'VehicleSpeed') AS speed_max,
           max(mean) FILTER (signal_name = 'VehicleSpeed') AS speed_avg,
           max(high - low) FILTER (signal_name = 'ElectricRange') AS electric_range_consumed
    FROM per_signal
    GROUP BY ALL
), ends AS (
    SELECT vehicle_id, start_time,
           first(latitude ORDER BY trace_time) AS start_latitude,
           first(longitude ORDER BY trace_time) AS start_longitude,
           last(latitude ORDER BY trace_time) AS end_latitude,
           last(longitude ORDER BY trace_time) AS end_longitude
    FROM trip_positions
    GROUP BY ALL
)
SELECT *,
       start_latitude::DECIMAL(38, 11)::DECIMAL(38, 6) || ','
           || start_longitude::DECIMAL(38, 11)::DECIMAL(38, 6) AS start_lat_long,
       end_latitude::DECIMAL(38, 11)::DECIMAL(38, 6) || ','
           || end_longitude::DECIMAL(38, 11)::DECIMAL(38, 6) AS end_lat_long
FROM trip_periods LEFT JOIN measures USING (vehicle_id, start_time) LEFT JOIN ends USING (vehicle_id, start_time)
