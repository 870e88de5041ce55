-- Ids added and removed between consecutive app-list loads.
WITH ids AS (SELECT DISTINCT "timestamp" AS ts, appid FROM app_listing WHERE appid IS NOT NULL),
loads AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT "timestamp" AS ts FROM app_listing)),
steps AS (SELECT * FROM loads WHERE prev IS NOT NULL)
SELECT s.ts AS "timestamp", i.appid, 'added' AS change
FROM steps AS s JOIN ids AS i ON i.ts = s.ts
WHERE NOT EXISTS (SELECT 1 FROM ids AS j WHERE j.ts = s.prev AND j.appid = i.appid)
UNION ALL
SELECT s.ts, i.appid, 'removed'
FROM steps AS s JOIN ids AS i ON i.ts = s.prev
WHERE NOT EXISTS (SELECT 1 FROM ids AS j WHERE j.ts = s.ts AND j.appid = i.appid)
