-- Current price of station '1001' per product.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
cur AS (SELECT o.ideess, o.product, o.price_eur_l, o.ingestion_ts FROM obs o JOIN (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM obs GROUP BY ideess, product) l ON o.ideess = l.ideess AND o.product = l.product AND o.ingestion_ts = l.ingestion_ts)
SELECT product, price_eur_l, ingestion_ts FROM cur WHERE ideess = '1001'
