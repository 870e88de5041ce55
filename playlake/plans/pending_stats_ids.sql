-- Stored games without any statistics record.
SELECT DISTINCT TRY_CAST(app_key AS BIGINT) AS appid
FROM store_responses
WHERE success AND data.type = 'game' AND regexp_full_match(app_key, '[0-9]+') AND TRY_CAST(app_key AS BIGINT) IS NOT NULL
  AND TRY_CAST(app_key AS BIGINT) NOT IN (SELECT appid FROM stats_responses WHERE appid IS NOT NULL)
