-- Landed captures with an unseen run id, earliest file per id, payload without a leading byte-order mark.
WITH c AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at, path) AS rn FROM landed_docs WHERE run_id IS NOT NULL)
SELECT run_id AS ingestion_id, coalesce(captured_at, landed_at) AS ingestion_ts, CAST(NULL AS BIGINT) AS record_count,
  CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS payload, source_url
FROM c WHERE rn = 1 AND run_id NOT IN (SELECT ingestion_id FROM raw_captures WHERE ingestion_id IS NOT NULL)
