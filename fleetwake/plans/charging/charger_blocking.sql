-- uses: stop_report, stop_stations, samples
WITH marks AS (
    SELECT vehicle_id, start_time, end_time, station_id, event_time,
           bool_or(state_code = 5) FILTER (signal_name = 'ChargeStatus' AND state_code IN (4, 5)) AS complete,
           bool_or(state_code > 1) FILTER (signal_name = 'ChargerType' AND state_code > 0) AS plugged
    FROM stop_report JOIN stop_stations USING (vehicle_id, start_time) JOIN samples USING (vehicle_id)
    WHERE charged AND start_time <= event_time AND event_time < end_time
    GROUP BY ALL
), spells AS (
    SELECT *, last_value(complete IGNORE NULLS) OVER stay
              AND coalesce(last_value(plugged IGNORE NULLS) OVER stay, true) AS blocked,
           epoch_us(lead(event_time, 1, end_time) OVER stay) - epoch_us(event_time) AS micros
    FROM marks
    WINDOW stay AS (PARTITION BY vehicle_id, start_time ORDER BY event_time)
)
SELECT vehicle_id, start_time, end_time, station_id, min(event_time) FILTER (complete) AS completed_time,
       sum(if(blocked, micros, 0)) / 6e7 AS blocked_minutes
FROM spells
GROUP BY ALL
HAVING completed_time IS NOT NULL
