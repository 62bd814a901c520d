-- SILVER price rows whose station is unknown or whose product is not one of the three.
SELECT p.ingestion_ts, p.ideess, p.product, p.price_eur_l, 'station' AS missing FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM station_registry s WHERE s.ideess = p.ideess)
UNION ALL
SELECT ingestion_ts, ideess, product, price_eur_l, 'product' FROM price_history
WHERE product IS NULL OR product NOT IN ('Gasoleo A', 'Gasolina 95', 'AdBlue')
