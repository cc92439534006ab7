-- uses: samples
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, number_value) AS seq_asc,
       count(*) OVER (PARTITION BY vehicle_id) + 1 - seq_asc AS seq_desc, event_time, number_value
FROM samples
WHERE signal_name = 'VehicleSpeed'
  AND make_timestamp(epoch_us(event_time) // 1000000 * 1000000)
      BETWEEN TIMESTAMP '2024-02-19 08:00:00.5' AND TIMESTAMP '2024-03-04 16:30:00'
