-- Distinct archive app ids and how many the store holds no details for.
WITH a AS (SELECT DISTINCT appid AS id FROM archive_apps WHERE appid IS NOT NULL),
     s AS (SELECT DISTINCT data.store_appid AS id FROM store_responses WHERE data.store_appid IS NOT NULL)
SELECT count(*) AS archive_ids, count(*) FILTER (WHERE id NOT IN (SELECT id FROM s)) AS missing FROM a
