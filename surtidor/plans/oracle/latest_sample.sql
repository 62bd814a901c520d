-- First station object of the newest capture (ties: smallest id, NULL first).
SELECT ingestion_id, ingestion_ts,
  CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN CAST(json_extract(payload, '$.ListaEESSPrecio[0]') AS VARCHAR) END END AS first_station
FROM raw_captures ORDER BY ingestion_ts DESC, ingestion_id ASC NULLS FIRST LIMIT 1
