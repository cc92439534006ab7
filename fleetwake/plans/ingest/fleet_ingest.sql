-- uses: incremental_ingest
SELECT * EXCLUDE (rawpath) FROM incremental_ingest
