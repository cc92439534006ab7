-- Each trip with the samples within it.
-- uses: trip_periods, samples
SELECT vehicle_id, start_time, signal_name, event_time, value
FROM trip_periods JOIN samples USING (vehicle_id)
WHERE date_trunc('second', event_time) BETWEEN start_time AND end_time
