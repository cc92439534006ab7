-- The file's full location is left out, because it depends on where the folder lies.
SELECT rawpath, segments[2] AS vehicle_id, sha256(segments[-1]) AS file_id,
       len(segments) = 3 AND rawpath = trim(rawpath, ' ') AS readable
FROM (SELECT rawpath, string_split(trim(rawpath, ' '), '/') AS segments FROM trace_files)
WHERE trim(rawpath, ' ') LIKE 'ingest/%.gz'
