-- Mean price per product and capture with the previous capture's mean and the change.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
t AS (SELECT product, ingestion_ts, CAST(sum(price_eur_l * 1000) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 1000) AS mean_price FROM obs GROUP BY product, ingestion_ts)
SELECT product, ingestion_ts, mean_price, lag(mean_price) OVER (PARTITION BY product ORDER BY ingestion_ts) AS prev_mean_price,
  mean_price - lag(mean_price) OVER (PARTITION BY product ORDER BY ingestion_ts) AS change FROM t
