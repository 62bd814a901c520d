-- Keys of RAW prices, the diesel key read in both spellings, that SILVER lacks, repeats or prices differently.
WITH docs AS (SELECT ingestion_id, ingestion_ts, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.ListaEESSPrecio') = 'ARRAY' THEN json_extract(payload, '$.ListaEESSPrecio') END END AS l FROM raw_captures),
els AS (SELECT ingestion_id, ingestion_ts, CAST(unnest(range(CAST(json_array_length(l) AS BIGINT))) AS INTEGER) AS pos, unnest(json_extract(l, '$[*]')) AS e FROM docs WHERE l IS NOT NULL),
texts AS (SELECT ingestion_id, ingestion_ts, pos, json_extract_string(e, '$.IDEESS') AS ideess, unnest([
    {'product': 'Gasoleo A', 'price': CASE WHEN list_contains(json_keys(e), 'Precio Gasoleo A') THEN json_extract_string(e, '$."Precio Gasoleo A"') ELSE json_extract_string(e, '$."Precio Gasóleo A"') END},
    {'product': 'Gasolina 95', 'price': json_extract_string(e, '$."Precio Gasolina 95 E5"')},
    {'product': 'AdBlue', 'price': json_extract_string(e, '$."Precio AdBlue"')}]) AS t FROM els),
prices AS (SELECT ingestion_id, ingestion_ts, pos, ideess, t.product AS product, TRY_CAST(trim(replace(t.price, ',', '.'), ' ') AS DECIMAL(10,3)) AS price FROM texts),
firsts AS (SELECT *, row_number() OVER (PARTITION BY ingestion_ts, ideess, product ORDER BY ingestion_id NULLS FIRST, pos, price) AS rn FROM prices WHERE ideess IS NOT NULL AND price IS NOT NULL),
held AS (SELECT ingestion_ts, ideess, product, count(*) AS n, min(price_eur_l) AS price FROM price_history GROUP BY ingestion_ts, ideess, product)
SELECT f.ingestion_ts, f.ideess, f.product, coalesce(h.n, 0) AS old_rows, h.price AS old_price, f.price AS new_price
FROM firsts f LEFT JOIN held h ON h.ingestion_ts = f.ingestion_ts AND h.ideess = f.ideess AND h.product = f.product
WHERE rn = 1 AND (h.n IS NULL OR h.n <> 1 OR h.price IS DISTINCT FROM f.price)
