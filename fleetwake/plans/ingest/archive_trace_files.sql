WITH objects AS (
    SELECT rawpath AS origin, rawpath LIKE 'ingest/%.gz' AS moves,
           if(moves, 'digested/' || rawpath[8:], rawpath) AS destination,
           (SELECT count(*) FROM trace_lines l WHERE l.rawpath = f.rawpath) AS line_count
    FROM trace_files f
    WHERE rawpath NOT LIKE '%/'
)
SELECT destination AS rawpath, max(origin) FILTER (moves) AS moved_from, count(*) > 1 AS replaced,
       arg_max(line_count, moves::INT) AS line_count
FROM objects
GROUP BY destination
