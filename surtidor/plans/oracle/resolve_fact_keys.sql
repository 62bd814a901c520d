-- SILVER prices with station and product surrogate keys (time key is checked separately).
SELECT g.station_key, CASE p.product WHEN 'Gasoleo A' THEN 1 WHEN 'Gasolina 95' THEN 2 WHEN 'AdBlue' THEN 3 END::BIGINT AS product_key,
  epoch_us(p.ingestion_ts) AS datetime_key, p.ideess, p.ingestion_ts, p.price_eur_l
FROM price_history p JOIN gold_stations g ON p.ideess = g.ideess
WHERE p.price_eur_l IS NOT NULL AND p.product IN ('Gasoleo A', 'Gasolina 95', 'AdBlue')
