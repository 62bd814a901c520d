-- Current price, coordinates and cheap / mid / expensive band by thirds of the product's range.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
cur AS (SELECT o.ideess, o.product, o.price_eur_l, o.ingestion_ts FROM obs o JOIN (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM obs GROUP BY ideess, product) l ON o.ideess = l.ideess AND o.product = l.product AND o.ingestion_ts = l.ingestion_ts),
coords AS (SELECT ideess, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lat) END AS lat, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lon) END AS lon FROM station_registry GROUP BY ideess),
rng AS (SELECT product, min(price_eur_l) AS lo, max(price_eur_l) AS hi FROM cur GROUP BY product)
SELECT c.ideess, c.product, c.price_eur_l, k.lat, k.lon,
  CASE WHEN r.hi = r.lo THEN 'mid' WHEN 3 * (c.price_eur_l - r.lo) < r.hi - r.lo THEN 'cheap' WHEN 3 * (c.price_eur_l - r.lo) < 2 * (r.hi - r.lo) THEN 'mid' ELSE 'expensive' END AS band
FROM cur c JOIN rng r ON c.product = r.product LEFT JOIN coords k ON c.ideess = k.ideess
