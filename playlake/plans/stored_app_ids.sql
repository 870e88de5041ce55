-- Inner app id of every stored store answer that has one.
SELECT data.store_appid AS appid FROM store_responses WHERE data.store_appid IS NOT NULL
