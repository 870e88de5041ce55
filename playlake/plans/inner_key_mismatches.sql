-- Store answers whose inner app id differs from the key they were requested under.
SELECT app_key, "timestamp", data.store_appid AS store_appid
FROM store_responses
WHERE data.store_appid IS NOT NULL
  AND (NOT regexp_full_match(app_key, '[0-9]+') OR TRY_CAST(app_key AS BIGINT) IS NULL
       OR TRY_CAST(app_key AS BIGINT) <> data.store_appid)
