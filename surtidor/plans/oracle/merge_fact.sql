-- Facts after upserting all resolved prices into the resolved prices before 2025-11-20 raised by 0.010.
WITH resolved AS (SELECT g.station_key, CASE p.product WHEN 'Gasoleo A' THEN 1 WHEN 'Gasolina 95' THEN 2 WHEN 'AdBlue' THEN 3 END::BIGINT AS product_key,
    epoch_us(p.ingestion_ts) AS datetime_key, p.ideess, p.ingestion_ts, p.price_eur_l
  FROM price_history p JOIN gold_stations g ON p.ideess = g.ideess
  WHERE p.price_eur_l IS NOT NULL AND p.product IN ('Gasoleo A', 'Gasolina 95', 'AdBlue')),
target AS (SELECT station_key, product_key, datetime_key, ideess, ingestion_ts, CAST(price_eur_l + 0.010 AS DECIMAL(10,3)) AS price_eur_l FROM resolved WHERE ingestion_ts < TIMESTAMPTZ '2025-11-20 00:00:00+00'),
src AS (SELECT ideess, product_key, ingestion_ts, count(*) AS n, min(station_key) AS station_key, min(datetime_key) AS datetime_key, min(price_eur_l) AS price_eur_l FROM resolved GROUP BY ideess, product_key, ingestion_ts),
ok AS (SELECT * FROM src WHERE n = 1)
SELECT t.station_key, t.product_key, t.datetime_key, t.ideess, t.ingestion_ts, CASE WHEN o.ideess IS NOT NULL THEN o.price_eur_l ELSE t.price_eur_l END AS price_eur_l
FROM target t LEFT JOIN ok o ON t.ideess = o.ideess AND t.product_key = o.product_key AND t.ingestion_ts = o.ingestion_ts
UNION ALL
SELECT o.station_key, o.product_key, o.datetime_key, o.ideess, o.ingestion_ts, o.price_eur_l FROM ok o
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.ideess = o.ideess AND t.product_key = o.product_key AND t.ingestion_ts = o.ingestion_ts)
