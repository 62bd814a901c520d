-- Diesel prices in [2025-11-10, 2025-12-01) with station attributes.
SELECT p.ingestion_ts, p.ideess, p.product, p.price_eur_l, s.rotulo, s.municipio, s.provincia, s.ccaa, s.lat, s.lon
FROM price_history p JOIN station_registry s ON p.ideess = s.ideess
WHERE p.price_eur_l IS NOT NULL AND p.product = 'Gasoleo A'
  AND p.ingestion_ts >= TIMESTAMPTZ '2025-11-10 00:00:00+00' AND p.ingestion_ts < TIMESTAMPTZ '2025-12-01 00:00:00+00'
