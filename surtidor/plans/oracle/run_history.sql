-- Refresh runs with a failure flag.
SELECT *, coalesce(status = 'ERROR', false) AS failed FROM etl_runs
