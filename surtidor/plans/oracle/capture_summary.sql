-- Number of stored captures, first and last capture time.
SELECT count(*) AS captures, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts FROM raw_captures
