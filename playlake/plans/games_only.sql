-- Successful stored answers keyed by a whole number whose type is exactly 'game'; repeats kept.
SELECT TRY_CAST(app_key AS BIGINT) AS appid
FROM store_responses
WHERE success AND regexp_full_match(app_key, '[0-9]+') AND TRY_CAST(app_key AS BIGINT) IS NOT NULL AND data.type = 'game'
