-- Stored answers whose success is true.
SELECT app_key, "timestamp", data.store_appid AS app_id FROM store_responses WHERE success
