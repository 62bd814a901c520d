-- Diesel price key of the first station over the newest 20 captures.
SELECT ingestion_id, ingestion_ts,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.ListaEESSPrecio[0]."Precio Gasoleo A"') END AS value
FROM raw_captures ORDER BY ingestion_ts DESC, ingestion_id ASC NULLS FIRST LIMIT 20
