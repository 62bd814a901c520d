-- Times at which the lowest current price of a product in a province falls.
WITH obs AS (SELECT product, ideess, ingestion_ts, min(price_eur_l) AS price FROM price_history WHERE price_eur_l > 0 GROUP BY product, ideess, ingestion_ts),
held AS (SELECT *, lead(ingestion_ts) OVER (PARTITION BY product, ideess ORDER BY ingestion_ts) AS until FROM obs),
homes AS (SELECT DISTINCT ideess, provincia FROM station_registry),
times AS (SELECT DISTINCT product, ingestion_ts FROM obs),
lows AS (SELECT t.product, provincia, t.ingestion_ts, min(price) AS low, min({'price': price, 'ideess': ideess}).ideess AS ideess
  FROM times t JOIN held h ON h.product = t.product AND h.ingestion_ts <= t.ingestion_ts AND (until IS NULL OR until > t.ingestion_ts) JOIN homes USING (ideess)
  GROUP BY t.product, provincia, t.ingestion_ts),
steps AS (SELECT *, lag(low) OVER (PARTITION BY product, provincia ORDER BY ingestion_ts) AS previous_low FROM lows)
SELECT product, provincia, ingestion_ts, low, previous_low, ideess FROM steps WHERE low < previous_low
