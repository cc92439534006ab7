-- The stops with a valid position, and their map cell.
-- uses: stop_report
SELECT *, floor(100 * latitude + 1e-9)::BIGINT AS cell_lat, floor(100 * longitude + 1e-9)::BIGINT AS cell_lon
FROM stop_report
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
