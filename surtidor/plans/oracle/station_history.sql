-- All price rows of station '1001'.
SELECT product, ingestion_ts, price_eur_l FROM price_history WHERE ideess = '1001'
