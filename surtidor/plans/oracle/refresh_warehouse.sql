-- GOLD facts after a whole refresh: SILVER = stored plus new RAW rows; keys with one SILVER row and one GOLD station.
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
pfirst AS (SELECT *, row_number() OVER (PARTITION BY ingestion_ts, ideess, product ORDER BY ingestion_id NULLS FIRST, pos) AS rn FROM prices WHERE ideess IS NOT NULL AND price_eur_l IS NOT NULL),
new_prices AS (SELECT ingestion_ts, ideess, product, price_eur_l FROM pfirst f WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM price_history p WHERE p.ingestion_ts = f.ingestion_ts AND p.ideess = f.ideess AND p.product = f.product)),
silver_prices AS (SELECT ingestion_ts, ideess, product, price_eur_l FROM price_history UNION ALL SELECT * FROM new_prices),
sfirst AS (SELECT ideess, row_number() OVER (PARTITION BY ideess ORDER BY ingestion_ts NULLS FIRST, ingestion_id NULLS FIRST, pos) AS rn FROM items WHERE ideess IS NOT NULL),
silver_st AS (SELECT ideess FROM station_registry UNION ALL SELECT ideess FROM sfirst s WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM station_registry r WHERE r.ideess = s.ideess)),
src_n AS (SELECT ideess, count(*) AS n FROM silver_st GROUP BY ideess),
gold AS (SELECT station_key, ideess FROM gold_stations
  UNION ALL SELECT ('0x' || substr(md5(s.ideess), 1, 15))::BIGINT, s.ideess FROM src_n s WHERE s.n = 1 AND NOT EXISTS (SELECT 1 FROM gold_stations g WHERE g.ideess = s.ideess)),
gold_n AS (SELECT ideess, count(*) AS n, min(station_key) AS station_key FROM gold GROUP BY ideess),
kn AS (SELECT ingestion_ts, ideess, product, count(*) AS n, min(price_eur_l) AS price_eur_l FROM silver_prices WHERE price_eur_l IS NOT NULL GROUP BY ingestion_ts, ideess, product)
SELECT g.station_key, CASE kn.product WHEN 'Gasoleo A' THEN 1 WHEN 'Gasolina 95' THEN 2 WHEN 'AdBlue' THEN 3 END::BIGINT AS product_key,
  epoch_us(kn.ingestion_ts) AS datetime_key, kn.ideess, kn.ingestion_ts, kn.price_eur_l
FROM kn JOIN gold_n g ON kn.ideess = g.ideess
WHERE kn.n = 1 AND g.n = 1 AND kn.product IN ('Gasoleo A', 'Gasolina 95', 'AdBlue')
