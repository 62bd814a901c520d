-- Surrogate key of every station id: the first 15 hex digits of its MD5 as a bigint.
SELECT DISTINCT ideess, ('0x' || substr(md5(ideess), 1, 15))::BIGINT AS station_key FROM station_registry
