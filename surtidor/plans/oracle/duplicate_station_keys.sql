-- Natural and surrogate station keys occurring more than once.
SELECT 'station_registry' AS table_name, 'ideess' AS key_column, ideess AS key_value, count(*) AS n FROM station_registry WHERE ideess IS NOT NULL GROUP BY ideess HAVING count(*) > 1
UNION ALL SELECT 'gold_stations', 'ideess', ideess, count(*) FROM gold_stations WHERE ideess IS NOT NULL GROUP BY ideess HAVING count(*) > 1
UNION ALL SELECT 'gold_stations', 'station_key', CAST(station_key AS VARCHAR), count(*) FROM gold_stations WHERE station_key IS NOT NULL GROUP BY station_key HAVING count(*) > 1
