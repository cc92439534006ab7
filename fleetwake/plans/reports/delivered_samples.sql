-- The samples under each of three labels: all of them, those received early, and those that came on time.
-- uses: samples
SELECT 'full' AS report_label, * FROM samples
UNION ALL
SELECT 'early', * FROM samples WHERE received_at < TIMESTAMP '2024-02-26'
UNION ALL
SELECT 'on_time', * FROM samples WHERE received_at <= event_time + INTERVAL 1 HOUR
