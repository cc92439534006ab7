-- uses: signal_resample
SELECT vehicle_id, bucket_time AS trace_time, north.avg_value AS latitude, east.avg_value AS longitude,
       north.total_signals + east.total_signals AS total_signals
FROM signal_resample north JOIN signal_resample east USING (vehicle_id, bucket_time)
WHERE north.signal_name = 'Latitude' AND east.signal_name = 'Longitude'
