-- Spread and population standard deviation of prices per product, province and capture time.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts)
SELECT o.product, s.provincia, o.ingestion_ts, count(DISTINCT o.ideess) AS stations, max(o.price_eur_l) - min(o.price_eur_l) AS spread,
  stddev_pop(CAST(o.price_eur_l AS DOUBLE)) AS stddev
FROM obs o JOIN station_registry s ON o.ideess = s.ideess GROUP BY o.product, s.provincia, o.ingestion_ts
