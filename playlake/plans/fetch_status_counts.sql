-- Fetch progress per endpoint.
WITH a AS (
    SELECT request_id, endpoint, appid, attempt, status,
           CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'ok'
                WHEN status = 429 THEN 'retry' ELSE 'failed' END AS outcome
    FROM (SELECT DISTINCT ON (request_id) * FROM fetch_log)
),
f AS (
    SELECT endpoint, appid, count(*) FILTER (WHERE outcome = 'retry') AS retries,
           arg_max(outcome, (attempt, request_id)) AS outcome
    FROM a GROUP BY endpoint, appid
)
SELECT endpoint, count(*) AS requested,
       count(*) - count(*) FILTER (WHERE outcome = 'retry') AS completed,
       count(*) FILTER (WHERE outcome = 'retry') AS remaining,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       CAST(sum(retries) AS BIGINT) AS retries
FROM f GROUP BY endpoint
