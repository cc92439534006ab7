-- uses: station_states
WITH changes AS (
    SELECT *
    FROM station_states
    QUALIFY down IS DISTINCT FROM lag(down) OVER (PARTITION BY station_id ORDER BY moment)
)
SELECT station_id, moment AS start_time, lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS outage_minutes,
       station_id IN (SELECT station_id FROM charging_stations) AS listed
FROM changes
QUALIFY down
