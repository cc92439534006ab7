-- Both reports as one timeline.
-- uses: trip_report, stop_report
SELECT 'trip' AS kind, *, end_latitude AS latitude, end_longitude AS longitude FROM trip_report
UNION ALL BY NAME
SELECT 'stop' AS kind, * FROM stop_report
