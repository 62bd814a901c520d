-- Chained ratios of the summed prices of stations priced on a date and on the product's date before.
WITH days AS (SELECT ideess, product, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS price_date, ingestion_ts, price_eur_l FROM price_history),
closing AS (SELECT ideess, product, price_date, min(price_eur_l) AS p FROM days d
  WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM days e WHERE e.ideess = d.ideess AND e.product = d.product AND e.price_date = d.price_date) GROUP BY ALL),
calendar AS (SELECT product, price_date, lag(price_date) OVER (PARTITION BY product ORDER BY price_date) AS before FROM (SELECT DISTINCT product, price_date FROM closing)),
steps AS (SELECT c.product, c.price_date, count(o.p) AS matched, sum(n.p) FILTER (o.p IS NOT NULL) AS now, sum(o.p) AS old
  FROM calendar c JOIN closing n ON n.product = c.product AND n.price_date = c.price_date
  LEFT JOIN closing o ON o.product = c.product AND o.price_date = c.before AND o.ideess = n.ideess GROUP BY ALL)
SELECT product, price_date, matched, 100 * product(CASE WHEN now > 0 AND old > 0 THEN CAST(now AS DOUBLE) / CAST(old AS DOUBLE) ELSE 1 END) OVER (PARTITION BY product ORDER BY price_date) AS index_value
FROM steps
