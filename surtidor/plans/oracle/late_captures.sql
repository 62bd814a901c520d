-- Valid landed captures with an unseen id that are older than the newest stored capture.
WITH docs AS (SELECT *, regexp_replace(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '^\s+|\s+$', '', 'g') AS document FROM landed_docs),
checked AS (SELECT *, CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT' THEN CASE WHEN json_type(document, '$.ListaEESSPrecio') = 'ARRAY' THEN 'ok' ELSE 'no_list' END ELSE 'bad_json' END AS state FROM docs),
v AS (SELECT path, run_id, landed_at, coalesce(captured_at, landed_at) AS ingestion_ts, source_url, document,
  CASE WHEN run_id IS NULL THEN 'no_id' WHEN state <> 'ok' THEN state END AS reason FROM checked)
SELECT path, run_id, ingestion_ts, landed_at, CAST(floor((epoch_us(landed_at) - epoch_us(ingestion_ts)) / 1000000) AS BIGINT) AS lag_s
FROM v WHERE reason IS NULL AND run_id NOT IN (SELECT ingestion_id FROM raw_captures WHERE ingestion_id IS NOT NULL)
  AND ingestion_ts < (SELECT max(ingestion_ts) FROM raw_captures)
