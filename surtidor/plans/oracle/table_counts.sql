-- Row count of each stored table.
SELECT 'raw_captures' AS table_name, count(*) AS row_count FROM raw_captures
UNION ALL SELECT 'landed_docs', count(*) FROM landed_docs
UNION ALL SELECT 'station_registry', count(*) FROM station_registry
UNION ALL SELECT 'gold_stations', count(*) FROM gold_stations
UNION ALL SELECT 'price_history', count(*) FROM price_history
UNION ALL SELECT 'etl_runs', count(*) FROM etl_runs
