-- Mean price of each brand per product and day against the mean of the provinces its stations lie in.
WITH days AS (SELECT *, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS price_date FROM price_history WHERE price_eur_l IS NOT NULL),
latest AS (SELECT ideess, product, price_date, max(ingestion_ts) AS ingestion_ts FROM days GROUP BY ALL),
closing AS (SELECT d.ideess, d.product, d.price_date, min(d.price_eur_l) AS price FROM days d JOIN latest USING (ideess, product, price_date, ingestion_ts) GROUP BY ALL),
joined AS (SELECT c.product, c.price_date, s.rotulo, CAST(c.price AS DOUBLE) AS price, avg(CAST(c.price AS DOUBLE)) OVER (PARTITION BY c.product, c.price_date, s.provincia) AS around
  FROM closing c JOIN station_registry s ON c.ideess = s.ideess)
SELECT product, price_date, rotulo, count(*) AS stations, avg(price) AS mean_price, avg(around) AS province_mean, round(avg(price) - avg(around), 9) AS premium
FROM joined GROUP BY product, price_date, rotulo
