-- uses: file_manifest
SELECT vehicle_id, 'ingest/' || vehicle_id || '/*.gz' AS file_glob, count(*) AS file_count,
       count(*) FILTER (len(string_split(rawpath, '/')) = 3) AS readable_files,
       make_timestamp(epoch_us(max(uploaded_at))) AS last_upload
FROM file_manifest JOIN trace_files USING (rawpath)
GROUP BY vehicle_id
