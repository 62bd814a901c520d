-- Row count and newest capture time of each layer.
SELECT 'RAW' AS layer, count(*) AS rows, max(ingestion_ts) AS latest_ts FROM raw_captures
UNION ALL SELECT 'SILVER', count(*), max(ingestion_ts) FROM price_history
UNION ALL SELECT 'GOLD', count(*), CAST(NULL AS TIMESTAMPTZ) FROM gold_stations
