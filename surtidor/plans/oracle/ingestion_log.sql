-- One outcome per landed file.
WITH docs AS (SELECT *, regexp_replace(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, '^\s+|\s+$', '', 'g') AS document FROM landed_docs),
checked AS (SELECT *, CASE WHEN json_valid(document) AND json_type(document) = 'OBJECT' THEN CASE WHEN json_type(document, '$.ListaEESSPrecio') = 'ARRAY' THEN 'ok' ELSE 'no_list' END ELSE 'bad_json' END AS state FROM docs),
v AS (SELECT path, run_id, landed_at, coalesce(captured_at, landed_at) AS ingestion_ts, source_url, document,
  CASE WHEN run_id IS NULL THEN 'no_id' WHEN state <> 'ok' THEN state END AS reason FROM checked),
firsts AS (SELECT run_id, arg_min(path, (landed_at, path)) AS first_path FROM v WHERE reason IS NULL GROUP BY run_id)
SELECT v.path, v.ingestion_ts,
  CASE WHEN v.reason IS NOT NULL THEN 'ERROR'
       WHEN v.run_id IN (SELECT ingestion_id FROM raw_captures WHERE ingestion_id IS NOT NULL) OR v.path <> f.first_path THEN 'DUPLICATE'
       ELSE 'SUCCESS' END AS status,
  CASE WHEN v.reason IS NULL THEN CAST(json_array_length(v.document, '$.ListaEESSPrecio') AS BIGINT) END AS record_count,
  CASE WHEN v.reason IS NOT NULL THEN 'rejected: ' || v.reason END AS error_message
FROM v LEFT JOIN firsts f ON v.run_id = f.run_id
