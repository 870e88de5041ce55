-- Each logged HTTP attempt classified as ok, retry or failed.
SELECT request_id, endpoint, appid, attempt, status,
       CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'ok'
            WHEN status = 429 THEN 'retry' ELSE 'failed' END AS outcome
FROM (SELECT DISTINCT ON (request_id) * FROM fetch_log)
