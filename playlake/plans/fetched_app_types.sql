-- (app id, type) of every stored answer keyed by a whole number and having a type.
SELECT TRY_CAST(app_key AS BIGINT) AS appid, data.type AS type
FROM store_responses
WHERE regexp_full_match(app_key, '[0-9]+') AND TRY_CAST(app_key AS BIGINT) IS NOT NULL AND data.type IS NOT NULL
