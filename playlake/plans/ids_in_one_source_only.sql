-- Ids known to only the store or only the statistics.
WITH s AS (SELECT DISTINCT data.store_appid AS id FROM store_responses WHERE data.store_appid IS NOT NULL),
     t AS (SELECT DISTINCT appid AS id FROM stats_responses WHERE appid IS NOT NULL),
     c AS (
        SELECT (SELECT count(*) FROM s WHERE id NOT IN (SELECT id FROM t)) AS store_only,
               (SELECT count(*) FROM t WHERE id NOT IN (SELECT id FROM s)) AS stats_only
     )
SELECT store_only, stats_only, store_only + stats_only AS total FROM c
