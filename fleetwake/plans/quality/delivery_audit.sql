-- uses: valid_events
WITH raw AS (
    SELECT vehicle_id, count(*) AS row_count,
           count(*) FILTER (event_time IS NULL OR wire_name IS NULL OR raw_value IS NULL) AS incomplete_rows
    FROM raw_events
    GROUP BY vehicle_id
), judged AS (
    SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
           row_number() OVER (PARTITION BY vehicle_id, event_time, wire_name, raw_value) AS copy_no,
           dense_rank() OVER (PARTITION BY vehicle_id, event_time, wire_name ORDER BY raw_value) AS text_no
    FROM valid_events
)
SELECT vehicle_id, row_count, incomplete_rows, row_count - incomplete_rows - count(event_time) AS misdated_rows,
       count(event_time) AS event_count, count(*) FILTER (copy_no > 1) AS repeated_events,
       count(*) FILTER (text_no = 2 AND copy_no = 1) AS conflicts, count(*) FILTER (delay > 3600) AS late_events,
       max(delay) AS max_delay_seconds
FROM raw LEFT JOIN judged USING (vehicle_id)
GROUP BY vehicle_id, row_count, incomplete_rows
