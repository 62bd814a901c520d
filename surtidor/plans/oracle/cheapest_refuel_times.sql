-- Hourly readings of whole weeks, each against the mean of its series' week.
WITH obs AS (SELECT ideess, product, epoch_us(ingestion_ts) AS t, min(price_eur_l) AS p FROM price_history WHERE price_eur_l > 0 GROUP BY ALL),
held AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY ideess, product ORDER BY t), t + 1) AS u FROM obs),
hours AS (SELECT ideess, product, p, unnest(range(CAST(ceil(t / 3600000000) AS BIGINT), CAST(ceil(u / 3600000000) AS BIGINT))) AS h FROM held),
placed AS (SELECT *, make_timestamptz(h * 3600000000) AT TIME ZONE 'Europe/Madrid' AS w FROM hours),
weeks AS (SELECT *, date_trunc('week', w) AS week FROM placed),
readings AS (SELECT *, count(*) OVER k AS n, avg(CAST(p AS DOUBLE)) OVER k AS mean FROM weeks WINDOW k AS (PARTITION BY ideess, product, week))
SELECT product, CAST(isodow(w) AS INTEGER) AS weekday, CAST(hour(w) AS INTEGER) AS hour, count(*) AS readings, round(avg(CAST(p AS DOUBLE) - mean), 9) AS mean_diff
FROM readings WHERE n * 3600 = epoch((CAST(week AS TIMESTAMP) + INTERVAL 7 DAY) AT TIME ZONE 'Europe/Madrid') - epoch(CAST(week AS TIMESTAMP) AT TIME ZONE 'Europe/Madrid')
GROUP BY ALL
