-- uses: station_states, station_outages
WITH observed AS (
    SELECT station_id, max(moment) AS last_report, max(max(moment)) OVER () AS observed_until,
           (epoch_us(observed_until) - epoch_us(min(moment))) / 3.6e9 AS span
    FROM station_states
    GROUP BY station_id
)
SELECT station_id, last_report, count(start_time) AS outages, span AS observed_hours,
       coalesce(sum(epoch_us(coalesce(end_time, observed_until)) - epoch_us(start_time)), 0) / 3.6e9 AS down_hours,
       1 - down_hours / nullif(span, 0) AS availability
FROM observed LEFT JOIN station_outages USING (station_id)
GROUP BY station_id, last_report, span
