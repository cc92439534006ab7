-- uses: located_stops
WITH cells AS (
    SELECT vehicle_id, cell_lat, cell_lon, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS stops,
           sum(epoch_us(end_time) - epoch_us(start_time)) AS micros
    FROM located_stops
    GROUP BY ALL
)
SELECT * EXCLUDE (micros), micros / 3.6e9 AS parked_hours,
       micros / nullif(sum(micros) OVER (PARTITION BY vehicle_id), 0) AS parked_share
FROM cells
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY micros DESC, cell_lat, cell_lon) = 1
