-- GOLD stations after a type-1 upsert from SILVER stations; ids with several source rows are rejected.
WITH src AS (SELECT ideess, count(*) AS n, min(rotulo) AS rotulo, min(direccion) AS direccion, min(municipio) AS municipio, min(provincia) AS provincia, min(ccaa) AS ccaa, min(lat) AS lat, min(lon) AS lon FROM station_registry GROUP BY ideess),
ok AS (SELECT * FROM src WHERE n = 1)
SELECT g.station_key, g.ideess,
  CASE WHEN o.ideess IS NOT NULL THEN o.rotulo ELSE g.rotulo END AS rotulo, CASE WHEN o.ideess IS NOT NULL THEN o.direccion ELSE g.direccion END AS direccion,
  CASE WHEN o.ideess IS NOT NULL THEN o.municipio ELSE g.municipio END AS municipio, CASE WHEN o.ideess IS NOT NULL THEN o.provincia ELSE g.provincia END AS provincia,
  CASE WHEN o.ideess IS NOT NULL THEN o.ccaa ELSE g.ccaa END AS ccaa, CASE WHEN o.ideess IS NOT NULL THEN o.lat ELSE g.lat END AS lat,
  CASE WHEN o.ideess IS NOT NULL THEN o.lon ELSE g.lon END AS lon
FROM gold_stations g LEFT JOIN ok o ON g.ideess = o.ideess
UNION ALL
SELECT ('0x' || substr(md5(o.ideess), 1, 15))::BIGINT, o.ideess, o.rotulo, o.direccion, o.municipio, o.provincia, o.ccaa, o.lat, o.lon
FROM ok o WHERE NOT EXISTS (SELECT 1 FROM gold_stations g WHERE g.ideess = o.ideess)
