-- Maximal runs of one price in every series.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
chg AS (SELECT ideess, product, ingestion_ts, price_eur_l, lag(price_eur_l) OVER (PARTITION BY ideess, product ORDER BY ingestion_ts) AS prev_price FROM obs),
runs AS (SELECT *, sum(CASE WHEN prev_price IS NULL OR prev_price <> price_eur_l THEN 1 ELSE 0 END) OVER (PARTITION BY ideess, product ORDER BY ingestion_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM chg)
SELECT ideess, product, min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts, min(price_eur_l) AS price_eur_l, count(*) AS observations FROM runs GROUP BY ideess, product, run
