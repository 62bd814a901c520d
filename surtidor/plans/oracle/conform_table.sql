-- SILVER prices in the declared column order and types.
SELECT CAST(ingestion_ts AS TIMESTAMPTZ) AS ingestion_ts, CAST(ideess AS VARCHAR) AS ideess, CAST(product AS VARCHAR) AS product, CAST(price_eur_l AS DECIMAL(10,3)) AS price_eur_l FROM price_history
