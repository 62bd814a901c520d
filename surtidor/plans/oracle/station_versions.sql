-- Runs of equal station attributes over the capture times that show the station.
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
seen AS (SELECT ideess, ingestion_ts, row(rotulo, direccion, municipio, provincia, ccaa) AS was,
  row_number() OVER (PARTITION BY ideess, ingestion_ts ORDER BY rotulo NULLS FIRST, direccion NULLS FIRST, municipio NULLS FIRST, provincia NULLS FIRST, ccaa NULLS FIRST) AS rn,
  rotulo, direccion, municipio, provincia, ccaa FROM items WHERE ideess IS NOT NULL),
lagged AS (SELECT *, lag(was) OVER w AS before, row_number() OVER w AS nth FROM seen WHERE rn = 1 WINDOW w AS (PARTITION BY ideess ORDER BY ingestion_ts))
SELECT ideess, ingestion_ts AS valid_from, lead(ingestion_ts) OVER (PARTITION BY ideess ORDER BY ingestion_ts) AS valid_to, rotulo, direccion, municipio, provincia, ccaa
FROM lagged WHERE nth = 1 OR was IS DISTINCT FROM before
