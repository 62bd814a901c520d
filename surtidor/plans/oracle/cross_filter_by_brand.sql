-- Province and municipality rankings for brand 'PETRONOVA'.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
cur AS (SELECT o.ideess, o.product, o.price_eur_l, o.ingestion_ts FROM obs o JOIN (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM obs GROUP BY ideess, product) l ON o.ideess = l.ideess AND o.product = l.product AND o.ingestion_ts = l.ingestion_ts),
j AS (SELECT c.*, r.provincia, r.municipio FROM cur c JOIN station_registry r ON c.ideess = r.ideess WHERE r.rotulo = 'PETRONOVA'),
g AS (SELECT 'provincia' AS dimension, provincia, CAST(NULL AS VARCHAR) AS municipio, product, CAST(sum(CAST(price_eur_l * 1000 AS HUGEINT)) AS HUGEINT) AS s, count(*) AS n FROM j GROUP BY provincia, product
      UNION ALL SELECT 'municipio', provincia, municipio, product, CAST(sum(CAST(price_eur_l * 1000 AS HUGEINT)) AS HUGEINT), count(*) FROM j GROUP BY provincia, municipio, product),
ranked AS (SELECT g.*, 1 + (SELECT count(*) FROM g g2 WHERE g2.dimension = g.dimension AND g2.product = g.product AND g2.s * g.n < g.s * g2.n) AS rank FROM g)
SELECT dimension, provincia, municipio, product, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 1000) AS mean_price, n AS stations, CAST(rank AS INTEGER) AS rank FROM ranked
