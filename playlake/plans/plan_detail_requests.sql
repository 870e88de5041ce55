-- One store request URL per distinct pending id.
SELECT DISTINCT appid, replace('https://store.api.example/appdetails?appids={}', '{}', CAST(appid AS VARCHAR)) AS url
FROM app_listing
WHERE "timestamp" = (SELECT max("timestamp") FROM app_listing)
  AND appid NOT IN (SELECT data.store_appid FROM store_responses WHERE data.store_appid IS NOT NULL)
