-- The documents that are JSON objects with complete meta and an object of signals.
SELECT profile_file, document
FROM (SELECT profile_file, CASE WHEN json_valid(profile_json) THEN profile_json END AS document FROM vehicle_profiles)
WHERE json_type(document, '$.signals') = 'OBJECT'
  AND list_has_all(json_keys(document, '$.meta'), ['make', 'model', 'mod_year', 'description', 'vehicle_type',
                                                   'vehicle_class', 'energy_fuels', 'energy_ports'])
