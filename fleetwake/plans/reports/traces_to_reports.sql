-- uses: fleet_ingest
WITH dated AS (
    SELECT * FROM fleet_ingest WHERE event_time >= TIMESTAMP '2000-01-01'
), changes AS (
    SELECT vehicle_id, event_time, state_code AS ignition
    FROM dated
    WHERE signal_name = 'IgnitionRunStatus'
    QUALIFY state_code IS DISTINCT FROM lag(state_code) OVER (PARTITION BY vehicle_id ORDER BY event_time, state_code)
), periods AS (
    SELECT vehicle_id, ignition, event_time AS start_time,
           lead(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time, ignition) AS end_time
    FROM changes
    QUALIFY end_time IS NOT NULL
), measured AS (
    SELECT p.vehicle_id, ignition, start_time, (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS duration,
           max(number_value) FILTER (signal_name = 'Odometer')
               - min(number_value) FILTER (signal_name = 'Odometer') AS km,
           max(number_value) FILTER (signal_name = 'FuelSinceRestart') AS litres,
           bool_or(signal_name = 'ChargerType' AND state_code >= 2) AS charged
    FROM periods p
    LEFT JOIN dated d
      ON d.vehicle_id = p.vehicle_id AND date_trunc('second', event_time) BETWEEN start_time AND end_time
    GROUP BY ALL
), registry AS (
    SELECT DISTINCT split_part(rawpath, '/', 2) AS vehicle_id
    FROM (SELECT rawpath FROM trace_files UNION SELECT rawpath FROM trace_lines)
    WHERE rawpath LIKE 'ingest/%.gz'
)
SELECT r.vehicle_id, (SELECT count(*) FROM fleet_ingest i WHERE i.vehicle_id = r.vehicle_id) AS samples,
       count(*) FILTER (ignition = 3) AS trips, count(*) FILTER (ignition = 1) AS stops,
       count(*) FILTER (ignition = 1 AND charged) AS charged_stops,
       coalesce(sum(duration) FILTER (ignition = 3), 0) AS driving_minutes,
       coalesce(sum(km) FILTER (ignition = 3), 0) AS distance,
       coalesce(sum(litres) FILTER (ignition = 3), 0) AS fuel_consumed,
       coalesce(sum(duration) FILTER (ignition = 1), 0) AS parked_minutes
FROM registry r LEFT JOIN measured USING (vehicle_id)
GROUP BY r.vehicle_id
