-- Whether a station was down at each instant at which it said so either way. Only ASCII case is ignored.
SELECT station_id, make_timestamp(epoch_us(reported_at)) AS moment,
       bool_or(lower(trim(station_state, ' ')) IN ('faulted', 'offline')) AS down
FROM station_reports
WHERE reported_at IS NOT NULL AND strlen(station_state) = length(station_state)
  AND lower(trim(station_state, ' ')) IN ('available', 'in_use', 'faulted', 'offline')
GROUP BY ALL
