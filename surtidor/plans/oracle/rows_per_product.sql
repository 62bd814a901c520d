-- SILVER price rows per product.
SELECT product, count(*) AS rows FROM price_history GROUP BY product
