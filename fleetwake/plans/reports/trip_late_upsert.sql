-- uses: delivered_periods
SELECT vehicle_id, start_time,
       CASE WHEN o.end_time IS NULL THEN 'inserted'
            WHEN n.end_time IS NULL THEN 'deleted'
            WHEN n.end_time != o.end_time OR n.distance IS DISTINCT FROM o.distance
              OR n.fuel_consumed IS DISTINCT FROM o.fuel_consumed OR n.speed_max IS DISTINCT FROM o.speed_max
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind,
       n.end_time, n.distance, n.fuel_consumed, n.speed_max, o.end_time AS old_end_time, o.distance AS old_distance
FROM (SELECT * FROM delivered_periods WHERE report_label = 'full' AND ignition = 3) n
FULL JOIN (SELECT * FROM delivered_periods WHERE report_label = 'on_time' AND ignition = 3) o
USING (vehicle_id, start_time)
