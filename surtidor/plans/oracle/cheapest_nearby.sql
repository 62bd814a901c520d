-- Cheapest current price of the same product within 20 km of each station, by comparing all pairs.
WITH latest AS (SELECT ideess, product, max(ingestion_ts) AS ingestion_ts FROM price_history WHERE price_eur_l IS NOT NULL GROUP BY ideess, product),
cur AS (SELECT p.ideess, p.product, min(p.price_eur_l) AS price_eur_l FROM price_history p JOIN latest USING (ideess, product, ingestion_ts) GROUP BY p.ideess, p.product),
places AS (SELECT ideess, radians(CAST(min(lat) AS DOUBLE)) AS la, radians(CAST(min(lon) AS DOUBLE)) AS lo FROM station_registry GROUP BY ideess
  HAVING min(lat) = max(lat) AND min(lon) = max(lon) AND count(*) = count(lat) AND count(*) = count(lon) AND abs(min(lat)) <= 90 AND abs(min(lon)) <= 180),
placed AS (SELECT * FROM cur JOIN places USING (ideess)),
pairs AS (SELECT a.ideess, a.product, a.price_eur_l, b.ideess AS cheapest_ideess, b.price_eur_l AS cheapest_price,
  round(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))), 3) AS distance_km
  FROM placed a JOIN placed b ON a.product = b.product)
SELECT ideess, product, price_eur_l, cheapest_ideess, cheapest_price, distance_km FROM pairs WHERE distance_km <= 20
QUALIFY row_number() OVER (PARTITION BY ideess, product ORDER BY cheapest_price, distance_km, cheapest_ideess) = 1
