-- Each price with the time it holds, cut at the borders of UTC dates.
WITH obs AS (SELECT ideess, product, epoch_us(ingestion_ts) AS t, min(price_eur_l) AS p FROM price_history GROUP BY ALL),
held AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY ideess, product ORDER BY t), (t // 86400000000 + 1) * 86400000000) AS u FROM obs),
days AS (SELECT *, unnest(range(t // 86400000000, (u - 1) // 86400000000 + 1)) AS d FROM held),
parts AS (SELECT *, greatest(t, d * 86400000000) AS a, least(u, (d + 1) * 86400000000) AS b FROM days)
SELECT ideess, product, DATE '1970-01-01' + CAST(d AS INTEGER) AS price_date, min(p) AS low_price, max(p) AS high_price, arg_max(p, a) AS close_price,
  CAST(sum(p * (b - a)) AS DOUBLE) / CAST(sum(b - a) AS DOUBLE) AS mean_price, count(*) FILTER (a = t) AS observations
FROM parts GROUP BY ideess, product, d
