-- uses: usable_profiles
SELECT profile_file, document IS NOT NULL AS usable,
       document ->> '$.meta.make' AS make, document ->> '$.meta.model' AS model,
       CASE WHEN regexp_full_match(document ->> '$.meta.mod_year', ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(document ->> '$.meta.mod_year' AS BIGINT) END AS model_year,
       document ->> '$.meta.description' AS description, document ->> '$.meta.vehicle_type' AS vehicle_type,
       document ->> '$.meta.vehicle_class' AS vehicle_class,
       string_split(document ->> '$.meta.energy_fuels', ',') AS fuels,
       string_split(document ->> '$.meta.energy_ports', ',') AS ports,
       len(json_keys(document, '$.signals')) AS signal_count
FROM vehicle_profiles LEFT JOIN usable_profiles USING (profile_file)
