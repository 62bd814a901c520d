-- Per series: number of ups and downs, distinct UTC capture dates, their ratio and the mean absolute change.
WITH obs AS (SELECT ideess, product, ingestion_ts, min(price_eur_l) AS price_eur_l FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product, ingestion_ts),
chg AS (SELECT *, price_eur_l - lag(price_eur_l) OVER (PARTITION BY ideess, product ORDER BY ingestion_ts) AS diff FROM obs)
SELECT ideess, product, count(*) FILTER (WHERE diff <> 0) AS changes, count(DISTINCT CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)) AS days,
  count(*) FILTER (WHERE diff <> 0) / count(DISTINCT CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)) AS changes_per_day,
  CAST(sum(abs(diff) * 1000) FILTER (WHERE diff <> 0) AS DOUBLE) / (CAST(count(*) FILTER (WHERE diff <> 0) AS DOUBLE) * 1000) AS mean_abs_change
FROM chg GROUP BY ideess, product
