-- uses: brackets
WITH pieces AS (
    SELECT *, epoch_us(least(end_time, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(start_time, midnight)) AS micros
    FROM (SELECT *, unnest(generate_series(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
          FROM brackets)
)
SELECT vehicle_id, signal_name, state_code, midnight::DATE AS state_date, sum(micros) / 1e6 AS held_seconds,
       count(*) AS brackets
FROM pieces
WHERE micros > 0
GROUP BY ALL
