-- uses: typed_signals, fleet_ingest
SELECT vehicle_id, signal_name, event_time, number_value, state_code,
       if(count(DISTINCT side) = 2, 'both', min(side)) AS origin
FROM (SELECT *, 'history' AS side FROM typed_signals
      UNION ALL
      SELECT *, 'upload' FROM fleet_ingest WHERE event_time >= TIMESTAMP '2000-01-01')
GROUP BY ALL
