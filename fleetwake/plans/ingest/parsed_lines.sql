-- The lines of trace files with their fields, and the reason if they are no message.
WITH documents AS (
    SELECT *, split_part(rawpath, '/', 2) AS vehicle_id,
           -- DuckDB's parser lets NaN, Infinity and trailing commas pass, so those are looked for outside strings.
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]')
                THEN line_text END AS document
    FROM trace_lines
    WHERE regexp_full_match(rawpath, 'ingest/[^/]*/[^/]*\.gz')
), fields AS (
    SELECT *, document ->> '$.timestamp' AS stamp, document ->> '$.name' AS wire_name,
           document ->> '$.value' AS raw_value,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number_shape
    FROM documents
), numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(stamp, number_shape) THEN TRY_CAST(stamp AS DECIMAL(28, 9)) END AS epoch,
           CASE WHEN regexp_full_match(raw_value, number_shape) AND isfinite(TRY_CAST(raw_value AS DOUBLE))
                THEN TRY_CAST(raw_value AS DOUBLE) END AS number
    FROM fields
)
SELECT rawpath, line_no, line_text, vehicle_id, wire_name, raw_value, number,
       CASE WHEN epoch >= 0 AND epoch < 253402300800000
            THEN make_timestamp(round(epoch * if(epoch >= 10000000000, 1000, 1000000))::BIGINT) END AS event_time,
       CASE WHEN document IS NULL THEN 'not_json_object'
            WHEN stamp IS NULL OR wire_name IS NULL OR raw_value IS NULL THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
FROM numbers
