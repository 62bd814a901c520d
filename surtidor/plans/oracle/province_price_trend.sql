-- Price trend per product, province and capture time (k station rows count k times).
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts)
SELECT o.product, s.provincia, o.ingestion_ts, CAST(sum(o.price_eur_l * 1000) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 1000) AS mean_price, min(o.price_eur_l) AS min_price, max(o.price_eur_l) AS max_price, count(DISTINCT o.ideess) AS stations
FROM obs o JOIN station_registry s ON o.ideess = s.ideess GROUP BY o.product, s.provincia, o.ingestion_ts
