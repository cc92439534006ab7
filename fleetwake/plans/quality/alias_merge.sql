-- uses: valid_events, signal_catalog
WITH mentions AS (
    SELECT signal_name, wire_name, NULL AS edit_id FROM signal_catalog
    UNION ALL
    SELECT signal_name, unnest(wire_names), edit_id FROM alias_edits WHERE edit_kind IN ('add', 'merge', 'set')
), final AS (
    SELECT DISTINCT signal_name, wire_name
    FROM mentions m
    WHERE signal_name IS NOT NULL AND wire_name IS NOT NULL
      AND NOT EXISTS (FROM alias_edits e
                      WHERE e.signal_name = m.signal_name AND e.edit_kind = 'set' AND e.wire_names IS NOT NULL
                        AND (m.edit_id IS NULL OR e.edit_id > m.edit_id))
)
SELECT f.signal_name, f.wire_name, c.wire_name IS NOT NULL AS built_in, count(vehicle_id) AS event_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM final f
LEFT JOIN signal_catalog c ON c.signal_name = f.signal_name AND c.wire_name = f.wire_name
LEFT JOIN valid_events e ON e.wire_name = f.wire_name
GROUP BY ALL
