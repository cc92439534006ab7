-- uses: samples
SELECT vehicle_id, band_id, signal_name, band_name, count(*) AS samples, avg(number_value) AS avg_value,
       count(*) / max(all_samples) AS sample_share
FROM (SELECT *, count(*) OVER (PARTITION BY vehicle_id, signal_name) AS all_samples FROM samples)
JOIN value_bands USING (signal_name)
WHERE number_value BETWEEN min_value AND max_value AND isfinite(min_value) AND isfinite(max_value)
GROUP BY ALL
