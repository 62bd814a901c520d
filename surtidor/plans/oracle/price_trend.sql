-- Mean, min, max and station count per product and capture time.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts)
SELECT product, ingestion_ts, CAST(sum(price_eur_l * 1000) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 1000) AS mean_price, min(price_eur_l) AS min_price, max(price_eur_l) AS max_price, count(DISTINCT ideess) AS stations
FROM obs GROUP BY product, ingestion_ts
