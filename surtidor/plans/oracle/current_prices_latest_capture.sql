-- Prices of the newest capture time only.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts)
SELECT ideess, product, price_eur_l, ingestion_ts FROM obs WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM obs)
