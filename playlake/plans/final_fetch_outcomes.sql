-- One final outcome per requested (endpoint, app id).
WITH a AS (
    SELECT request_id, endpoint, appid, attempt, status,
           CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'ok'
                WHEN status = 429 THEN 'retry' ELSE 'failed' END AS outcome
    FROM (SELECT DISTINCT ON (request_id) * FROM fetch_log)
)
SELECT endpoint, appid, CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'retry') AS INTEGER) AS retries,
       arg_max(attempt, (attempt, request_id)) AS final_attempt,
       arg_max(status, (attempt, request_id)) AS final_status,
       arg_max(outcome, (attempt, request_id)) AS outcome
FROM a GROUP BY endpoint, appid
