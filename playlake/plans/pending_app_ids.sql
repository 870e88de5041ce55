-- Ids of the newest app-list load without stored store details; repeats kept.
SELECT appid FROM app_listing
WHERE "timestamp" = (SELECT max("timestamp") FROM app_listing)
  AND appid NOT IN (SELECT data.store_appid FROM store_responses WHERE data.store_appid IS NOT NULL)
