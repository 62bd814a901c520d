-- Recorded station count beside the actual list length of every capture.
SELECT ingestion_id, ingestion_ts, record_count, actual_count,
  CASE WHEN record_count IS NOT NULL AND actual_count IS NOT NULL THEN record_count <> actual_count END AS mismatch
FROM (SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN CAST(json_array_length(payload, '$.ListaEESSPrecio') AS BIGINT) END END AS actual_count FROM raw_captures)
