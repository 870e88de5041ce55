-- Every distinct parseable date text rendered as yyyy/MM/dd HH:mm:ss.
WITH texts AS (
    SELECT data.release_date.date AS t FROM store_responses
    UNION SELECT "Date" FROM price_points
    UNION SELECT "Time" FROM player_counts
),
dates AS (
    SELECT t, CASE WHEN year(p) = 0 THEN NULL ELSE p END AS parsed FROM (
        SELECT t, CASE
            WHEN lower(t) IN ('coming soon', 'to be announced') THEN NULL
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match(t, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}') THEN try_strptime(t, '%d %b, %Y')
            WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(t, '%b %d, %Y')
            WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{4}') THEN try_strptime(t, '%b %Y')
            WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{4}') THEN try_strptime(t, '%B %Y')
            WHEN regexp_full_match(t, 'Q[1-4] [0-9]{4}') THEN make_timestamp(CAST(substr(t, 4, 4) AS BIGINT), CAST(substr(t, 2, 1) AS BIGINT) * 3 - 2, 1, 0, 0, 0)
            WHEN regexp_full_match(t, '[0-9]{4}') THEN make_timestamp(CAST(t AS BIGINT), 1, 1, 0, 0, 0)
        END AS p
        FROM texts WHERE t IS NOT NULL
    )
)
SELECT t AS text, strftime(parsed, '%Y/%m/%d %H:%M:%S') AS formatted FROM dates WHERE parsed IS NOT NULL
