-- Stations of each capture against those of the source's capture before it.
WITH docs AS (SELECT source_url, ingestion_ts, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN json_extract(payload, '$.ListaEESSPrecio') END END AS l FROM raw_captures),
els AS (SELECT source_url, ingestion_ts, unnest(json_extract(l, '$[*]')) AS e FROM docs WHERE l IS NOT NULL),
items AS (SELECT source_url, ingestion_ts, json_extract_string(e, '$.IDEESS') AS ideess, trim(json_extract_string(e, '$."Rótulo"'), ' ') AS rotulo,
  TRY_CAST(trim(replace(json_extract_string(e, '$."Precio Gasoleo A"'), ',', '.'), ' ') AS DECIMAL(10,3)) AS gasoleo_a,
  TRY_CAST(trim(replace(json_extract_string(e, '$."Precio Gasolina 95 E5"'), ',', '.'), ' ') AS DECIMAL(10,3)) AS gasolina_95,
  TRY_CAST(trim(replace(json_extract_string(e, '$."Precio AdBlue"'), ',', '.'), ' ') AS DECIMAL(10,3)) AS adblue FROM els),
least AS (SELECT *, row_number() OVER (PARTITION BY source_url, ingestion_ts, ideess
  ORDER BY rotulo NULLS FIRST, gasoleo_a NULLS FIRST, gasolina_95 NULLS FIRST, adblue NULLS FIRST) AS rn FROM items WHERE ideess IS NOT NULL),
s AS (SELECT source_url, ingestion_ts, ideess, rotulo, gasoleo_a, gasolina_95, adblue FROM least WHERE rn = 1),
c AS (SELECT *, lag(ingestion_ts) OVER (PARTITION BY source_url ORDER BY ingestion_ts) AS before FROM (SELECT DISTINCT source_url, ingestion_ts FROM docs WHERE l IS NOT NULL)),
n AS (SELECT s.*, c.before FROM s JOIN c USING (source_url, ingestion_ts)),
o AS (SELECT s.* REPLACE (c.ingestion_ts AS ingestion_ts) FROM s JOIN c ON s.source_url = c.source_url AND s.ingestion_ts = c.before)
SELECT coalesce(n.source_url, o.source_url) AS source_url, coalesce(n.ingestion_ts, o.ingestion_ts) AS ingestion_ts, coalesce(n.ideess, o.ideess) AS ideess,
  CASE WHEN o.ideess IS NULL THEN 'added' WHEN n.ideess IS NULL THEN 'removed' ELSE 'changed' END AS change, n.rotulo, n.gasoleo_a, n.gasolina_95, n.adblue
FROM n FULL JOIN o ON n.source_url = o.source_url AND n.ingestion_ts = o.ingestion_ts AND n.ideess = o.ideess
WHERE n.ideess IS NULL OR o.ideess IS NULL
  OR row(n.rotulo, n.gasoleo_a, n.gasolina_95, n.adblue) IS DISTINCT FROM row(o.rotulo, o.gasoleo_a, o.gasolina_95, o.adblue)
