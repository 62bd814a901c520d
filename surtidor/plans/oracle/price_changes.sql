-- Previous price, difference and direction of every observation of every series.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
chg AS (SELECT ideess, product, ingestion_ts, price_eur_l, lag(price_eur_l) OVER (PARTITION BY ideess, product ORDER BY ingestion_ts) AS prev_price FROM obs)
SELECT ideess, product, ingestion_ts, price_eur_l, prev_price, CAST(price_eur_l - prev_price AS DECIMAL(11,3)) AS diff, CASE WHEN price_eur_l > prev_price THEN 'up' WHEN price_eur_l < prev_price THEN 'down' WHEN price_eur_l = prev_price THEN 'flat' END AS direction FROM chg
