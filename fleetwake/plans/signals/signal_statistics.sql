-- uses: samples, signal_catalog
WITH wanted AS (
    SELECT vehicle_id,
           unnest((SELECT list(DISTINCT signal_name) FROM signal_catalog WHERE state_labels IS NULL)) AS signal_name
    FROM vehicles
)
SELECT vehicle_id, signal_name, count(value) AS samples, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value, avg(value) AS avg_value, max(value) - min(value) AS delta_value,
       var_pop(value) AS pop_variance, stddev_pop(value) AS pop_stddev,
       var_samp(value) AS samp_variance, stddev_samp(value) AS samp_stddev
FROM wanted LEFT JOIN samples USING (vehicle_id, signal_name)
GROUP BY ALL
