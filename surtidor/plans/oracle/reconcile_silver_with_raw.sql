-- Price keys and prices of each capture time in the captures and in the stored prices.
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
r AS (SELECT ingestion_ts, ideess, product, list(DISTINCT price_eur_l) AS p FROM prices WHERE ideess IS NOT NULL AND price_eur_l IS NOT NULL GROUP BY ALL),
s AS (SELECT ingestion_ts, ideess, product, list(DISTINCT price_eur_l) AS q FROM price_history GROUP BY ALL),
k AS (SELECT coalesce(r.ingestion_ts, s.ingestion_ts) AS ingestion_ts, p, q FROM r FULL JOIN s ON r.ingestion_ts = s.ingestion_ts AND r.ideess = s.ideess AND r.product = s.product)
SELECT t.ingestion_ts, count(p) AS raw_keys, count(q) AS silver_keys, count(*) FILTER (p IS NOT NULL AND q IS NULL) AS missing,
  count(*) FILTER (p IS NULL AND q IS NOT NULL) AS extra, count(*) FILTER (p IS NOT NULL AND q IS NOT NULL AND NOT list_has_any(p, q)) AS different
FROM (SELECT DISTINCT ingestion_ts FROM raw_captures) t LEFT JOIN k ON t.ingestion_ts = k.ingestion_ts GROUP BY t.ingestion_ts
