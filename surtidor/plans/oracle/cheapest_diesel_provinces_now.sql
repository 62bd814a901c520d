-- Provinces ranked by exact mean current diesel price.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
cur AS (SELECT o.ideess, o.product, o.price_eur_l, o.ingestion_ts FROM obs o JOIN (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM obs GROUP BY ideess, product) l ON o.ideess = l.ideess AND o.product = l.product AND o.ingestion_ts = l.ingestion_ts),
g AS (SELECT c.product, r.provincia, CAST(sum(CAST(c.price_eur_l * 1000 AS HUGEINT)) AS HUGEINT) AS s, count(*) AS n FROM cur c JOIN station_registry r ON c.ideess = r.ideess WHERE c.product = 'Gasoleo A' GROUP BY c.product, r.provincia),
ranked AS (SELECT g.*, 1 + (SELECT count(*) FROM g g2 WHERE g2.product = g.product AND g2.s * g.n < g.s * g2.n) AS rank FROM g)
SELECT provincia, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 1000) AS mean_price, n AS stations, CAST(rank AS INTEGER) AS rank FROM ranked
