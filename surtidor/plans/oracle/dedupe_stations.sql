-- One row per station id, attributes from its first sighting by (time, id, position).
WITH docs AS (SELECT ingestion_id, ingestion_ts, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN json_extract(payload, '$.ListaEESSPrecio') END END AS l FROM raw_captures),
els AS (SELECT ingestion_id, ingestion_ts, CAST(unnest(range(CAST(json_array_length(l) AS BIGINT))) AS INTEGER) AS pos, unnest(json_extract(l, '$[*]')) AS e FROM docs WHERE l IS NOT NULL),
items AS (SELECT ingestion_id, ingestion_ts, pos, e, json_extract_string(e, '$.IDEESS') AS ideess,
  trim(json_extract_string(e, '$."Rótulo"'), ' ') AS rotulo, trim(json_extract_string(e, '$."Dirección"'), ' ') AS direccion,
  trim(json_extract_string(e, '$.Municipio'), ' ') AS municipio, trim(json_extract_string(e, '$.Provincia'), ' ') AS provincia,
  trim(json_extract_string(e, '$.CCAA'), ' ') AS ccaa,
  TRY_CAST(trim(replace(json_extract_string(e, '$.Latitud'), ',', '.'), ' ') AS DECIMAL(10,6)) AS lat,
  TRY_CAST(trim(replace(json_extract_string(e, '$."Longitud (WGS84)"'), ',', '.'), ' ') AS DECIMAL(10,6)) AS lon,
  json_extract_string(e, '$."Precio Gasoleo A"') AS t1, json_extract_string(e, '$."Precio Gasolina 95 E5"') AS t2, json_extract_string(e, '$."Precio AdBlue"') AS t3
  FROM els),
prices AS (SELECT ingestion_id, ingestion_ts, pos, ideess, 'Gasoleo A' AS product, TRY_CAST(trim(replace(t1, ',', '.'), ' ') AS DECIMAL(10,3)) AS price_eur_l FROM items
  UNION ALL SELECT ingestion_id, ingestion_ts, pos, ideess, 'Gasolina 95', TRY_CAST(trim(replace(t2, ',', '.'), ' ') AS DECIMAL(10,3)) FROM items
  UNION ALL SELECT ingestion_id, ingestion_ts, pos, ideess, 'AdBlue', TRY_CAST(trim(replace(t3, ',', '.'), ' ') AS DECIMAL(10,3)) FROM items),
firsts AS (SELECT *, row_number() OVER (PARTITION BY ideess ORDER BY ingestion_ts NULLS FIRST, ingestion_id NULLS FIRST, pos) AS rn FROM items WHERE ideess IS NOT NULL)
SELECT ideess, rotulo, direccion, municipio, provincia, ccaa, lat, lon FROM firsts WHERE rn = 1
