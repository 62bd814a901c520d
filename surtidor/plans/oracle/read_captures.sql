-- Landed files as RAW-shaped rows, one leading byte-order mark removed.
SELECT path, run_id AS ingestion_id, coalesce(captured_at, landed_at) AS ingestion_ts,
  CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS payload, source_url FROM landed_docs
