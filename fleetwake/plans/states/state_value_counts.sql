-- uses: samples, signal_catalog
WITH codes AS (
    SELECT signal_name, state_labels, unnest(generate_series(0, len(state_labels))) AS state_code FROM signal_catalog
), wanted AS (
    SELECT vehicle_id, unnest((SELECT list(codes) FROM codes), max_depth := 2) FROM vehicles
)
SELECT vehicle_id, signal_name, state_code, w.state_labels[state_code] AS state_label, count(event_time) AS samples
FROM wanted w LEFT JOIN samples USING (vehicle_id, signal_name, state_code)
GROUP BY ALL
