-- The complete raw events from 2000 on, with their value as a number where it is one. Times are UTC.
SELECT vehicle_id,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(received_at)) AS received_at,
       wire_name,
       raw_value,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(raw_value AS DOUBLE)) THEN TRY_CAST(raw_value AS DOUBLE) END AS number
FROM raw_events
WHERE epoch_us(event_time) >= epoch_us(TIMESTAMP '2000-01-01') AND wire_name IS NOT NULL AND raw_value IS NOT NULL
