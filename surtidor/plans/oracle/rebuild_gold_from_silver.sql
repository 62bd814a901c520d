-- GOLD facts rebuilt from SILVER: stations with one row, price keys with one row.
WITH st AS (SELECT ideess FROM station_registry GROUP BY ideess HAVING count(*) = 1),
k AS (SELECT ingestion_ts, ideess, product, count(*) AS n, min(price_eur_l) AS price_eur_l FROM price_history
      WHERE price_eur_l IS NOT NULL AND product IN ('Gasoleo A', 'Gasolina 95', 'AdBlue') GROUP BY ingestion_ts, ideess, product)
SELECT ('0x' || substr(md5(k.ideess), 1, 15))::BIGINT AS station_key,
  CASE k.product WHEN 'Gasoleo A' THEN 1 WHEN 'Gasolina 95' THEN 2 WHEN 'AdBlue' THEN 3 END::BIGINT AS product_key,
  epoch_us(k.ingestion_ts) AS datetime_key, k.ideess, k.ingestion_ts, k.price_eur_l
FROM k JOIN st ON k.ideess = st.ideess WHERE k.n = 1
