-- Three-hour slots between each endpoint's first and last capture with no capture.
WITH seen AS (SELECT DISTINCT source_url, to_timestamp(floor(epoch(ingestion_ts) / 10800) * 10800) AS slot_start FROM raw_captures
              WHERE ingestion_id IS NOT NULL AND ingestion_ts IS NOT NULL),
span AS (SELECT source_url, min(slot_start) AS lo, max(slot_start) AS hi FROM seen GROUP BY source_url),
grid AS (SELECT source_url, unnest(generate_series(lo, hi, INTERVAL 3 HOUR)) AS slot_start FROM span)
SELECT g.source_url, g.slot_start FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.source_url = g.source_url AND s.slot_start = g.slot_start)
