-- Each event with every definition in its vehicle's profile that lists its wire name.
-- uses: valid_events, profile_signal_catalog
SELECT e.*, d.*,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') THEN TRY_CAST(raw_value AS BIGINT) END AS whole_number,
       CASE WHEN list_contains(true_words, raw_value) THEN true
            WHEN list_contains(false_words, raw_value) THEN false END AS spoken_flag
FROM valid_events e JOIN vehicles USING (vehicle_id) JOIN profile_signal_catalog d USING (profile_file)
WHERE list_contains(wire_names, wire_name)
