-- The 5 cheapest and 5 dearest series per product, ties by station id.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
cur AS (SELECT o.ideess, o.product, o.price_eur_l, o.ingestion_ts FROM obs o JOIN (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM obs GROUP BY ideess, product) l ON o.ideess = l.ideess AND o.product = l.product AND o.ingestion_ts = l.ingestion_ts),
coords AS (SELECT ideess, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lat) END AS lat, CASE WHEN count(DISTINCT (lat, lon)) = 1 THEN min(lon) END AS lon FROM station_registry GROUP BY ideess),
ranked AS (SELECT product, ideess, price_eur_l,
   row_number() OVER (PARTITION BY product ORDER BY price_eur_l ASC, ideess ASC) AS r_low,
   row_number() OVER (PARTITION BY product ORDER BY price_eur_l DESC, ideess ASC) AS r_high FROM cur)
SELECT product, 'cheapest' AS direction, CAST(r_low AS INTEGER) AS rank, r.ideess, price_eur_l, k.lat, k.lon FROM ranked r LEFT JOIN coords k ON r.ideess = k.ideess WHERE r_low <= 5
UNION ALL
SELECT product, 'dearest', CAST(r_high AS INTEGER), r.ideess, price_eur_l, k.lat, k.lon FROM ranked r LEFT JOIN coords k ON r.ideess = k.ideess WHERE r_high <= 5
