-- Accepted landed captures with an unseen run id, earliest file per id.
WITH docs AS (SELECT *, regexp_replace(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '^\s+|\s+$', '', 'g') AS document FROM landed_docs),
checked AS (SELECT *, CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT' THEN CASE WHEN json_type(document, '$.ListaEESSPrecio') = 'ARRAY' THEN 'ok' ELSE 'no_list' END ELSE 'bad_json' END AS state FROM docs),
v AS (SELECT path, run_id, landed_at, coalesce(captured_at, landed_at) AS ingestion_ts, source_url, document,
  CASE WHEN run_id IS NULL THEN 'no_id' WHEN state <> 'ok' THEN state END AS reason FROM checked),
acc AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at, path) AS rn FROM v WHERE reason IS NULL)
SELECT run_id AS ingestion_id, ingestion_ts, CAST(json_array_length(document, '$.ListaEESSPrecio') AS BIGINT) AS record_count, document AS payload, source_url
FROM acc WHERE rn = 1 AND run_id NOT IN (SELECT ingestion_id FROM raw_captures WHERE ingestion_id IS NOT NULL)
