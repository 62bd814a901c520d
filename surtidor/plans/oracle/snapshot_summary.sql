-- SILVER price rows with exact distinct capture and station counts.
SELECT count(*) AS total_rows, count(DISTINCT ingestion_ts) AS captures, count(DISTINCT ideess) AS stations FROM price_history
