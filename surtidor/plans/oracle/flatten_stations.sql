-- One row per station-list element with its id and JSON text.
WITH docs AS (SELECT ingestion_id, ingestion_ts, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN json_extract(payload, '$.ListaEESSPrecio') END END AS l FROM raw_captures),
els AS (SELECT ingestion_id, ingestion_ts, CAST(unnest(range(CAST(json_array_length(l) AS BIGINT))) AS INTEGER) AS pos, unnest(json_extract(l, '$[*]')) AS e FROM docs WHERE l IS NOT NULL)
SELECT ingestion_id, ingestion_ts, pos, json_extract_string(e, '$.IDEESS') AS ideess, CAST(e AS VARCHAR) AS element FROM els
