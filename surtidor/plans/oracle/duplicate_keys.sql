-- SILVER price keys held by more than one row.
SELECT ingestion_ts, ideess, product, count(*) AS n, count(DISTINCT price_eur_l) AS prices
FROM price_history GROUP BY ingestion_ts, ideess, product HAVING count(*) > 1
