-- The mean position in each minute of a trip that has both coordinates.
-- uses: trip_samples
WITH means AS (
    SELECT vehicle_id, start_time, signal_name, date_trunc('minute', event_time + INTERVAL 30 SECOND) AS trace_time,
           avg(value) AS mean, count(*) AS readings
    FROM trip_samples
    GROUP BY ALL
)
SELECT vehicle_id, start_time, trace_time, north.mean AS latitude, east.mean AS longitude,
       north.readings + east.readings AS total_signals
FROM means north JOIN means east USING (vehicle_id, start_time, trace_time)
WHERE north.signal_name = 'Latitude' AND east.signal_name = 'Longitude'
