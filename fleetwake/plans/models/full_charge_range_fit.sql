-- uses: signal_resample
WITH paired AS (
    SELECT vehicle_id, soc.avg_value AS x, reach.avg_value AS y
    FROM signal_resample soc JOIN signal_resample reach USING (vehicle_id, bucket_time)
    WHERE soc.signal_name = 'BatterySOC' AND reach.signal_name = 'ElectricRange'
)
SELECT vehicle_id, count(*) AS points, regr_slope(y, x) AS km_per_percent,
       regr_intercept(y, x) + 100 * regr_slope(y, x) AS full_range_km,
       if(max(y) - min(y) > 1e-12 * max(abs(y)), corr(x, y) ^ 2, NULL) AS r_squared
FROM paired
GROUP BY vehicle_id
HAVING count(*) >= 3 AND max(x) - min(x) > 5.0001
