-- Time dimension rows of the distinct SILVER capture times, parts in UTC.
WITH t AS (SELECT DISTINCT ingestion_ts, ingestion_ts AT TIME ZONE 'UTC' AS local_ts FROM price_history WHERE ingestion_ts IS NOT NULL)
SELECT epoch_us(ingestion_ts) AS datetime_key, ingestion_ts, CAST(local_ts AS DATE) AS fecha, strftime(local_ts, '%H:%M:%S.%f') AS hora,
  CAST(day(local_ts) AS INTEGER) AS dia, CAST(month(local_ts) AS INTEGER) AS mes, CAST(year(local_ts) AS INTEGER) AS ano
FROM t
