-- uses: usable_profiles
WITH entries AS (
    SELECT profile_file, unnest(json_keys(document, '$.signals')) AS signal_name,
           unnest(json_extract(document, '$.signals.*')) AS spec
    FROM usable_profiles
), typed AS (
    SELECT *, lower(replace(spec ->> '$.type', 'Table', '')) AS value_type,
           [if(isfinite(bound), if(value_type = 'integer', trunc(bound), bound), NULL)
            FOR bound IN TRY_CAST([spec ->> '$.range_min', spec ->> '$.range_max'] AS DOUBLE[])] AS bounds
    FROM entries
    WHERE (spec ->> '$.type') IN ('EnumTable', 'StringTable', 'IntegerTable', 'FloatTable', 'BooleanTable')
)
SELECT profile_file, signal_name, value_type,
       coalesce(string_split(spec ->> '$.signal_strings', ','), []) AS wire_names,
       CASE WHEN value_type = 'enum' THEN string_split(spec ->> '$.enum_vals', ' ') END AS enum_labels,
       CASE WHEN value_type IN ('integer', 'float') THEN bounds[1] END AS range_min,
       CASE WHEN value_type IN ('integer', 'float') THEN bounds[2] END AS range_max,
       CASE WHEN value_type = 'boolean'
            THEN coalesce(string_split(spec ->> '$.true_strings', ','), ['true']) END AS true_words,
       CASE WHEN value_type = 'boolean'
            THEN coalesce(string_split(spec ->> '$.false_strings', ','), ['false']) END AS false_words,
       CASE WHEN value_type = 'boolean'
            THEN json_extract(spec, '$.default')::VARCHAR IS NOT DISTINCT FROM 'true' END AS default_value
FROM typed
WHERE value_type != 'enum' OR (spec ->> '$.enum_vals') IS NOT NULL
