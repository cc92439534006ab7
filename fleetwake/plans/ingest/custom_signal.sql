-- uses: valid_events
WITH parsed AS (
    SELECT vehicle_id, event_time, raw_value,
           CASE WHEN regexp_full_match(raw_value || ';', '( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *;){4}')
                THEN TRY_CAST(string_split(raw_value, ';') AS DOUBLE[]) END AS pieces,
           CASE WHEN len(list_filter(pieces, lambda piece: isfinite(piece))) = 4 THEN pieces END AS kpa
    FROM valid_events
    WHERE wire_name = 'tyre_pressures'
)
SELECT vehicle_id, event_time, raw_value, kpa[1] / 100 AS front_left, kpa[2] / 100 AS front_right,
       kpa[3] / 100 AS rear_left, kpa[4] / 100 AS rear_right,
       coalesce(list_min(kpa) >= 100 AND list_max(kpa) <= 450, false) AS is_valid
FROM parsed
