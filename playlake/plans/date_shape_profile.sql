-- Date values per column and first matching shape, with how many fail to parse.
WITH vals AS (
    SELECT 'release_date' AS column_name, data.release_date.date AS t FROM store_responses
    UNION ALL SELECT 'price_date', "Date" FROM price_points
    UNION ALL SELECT 'player_time', "Time" FROM player_counts
),
texts AS (SELECT DISTINCT t FROM vals),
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
),
shaped AS (
    SELECT column_name, t, CASE
        WHEN t IS NULL THEN 'null'
        WHEN lower(t) IN ('coming soon', 'to be announced') THEN 'announce'
        WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_date'
        WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN 'iso_minute'
        WHEN regexp_full_match(t, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}') THEN 'day_month_year'
        WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN 'month_day_year'
        WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{4}') THEN 'short_month_year'
        WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{4}') THEN 'full_month_year'
        WHEN regexp_full_match(t, 'Q[1-4] [0-9]{4}') THEN 'quarter'
        WHEN regexp_full_match(t, '[0-9]{4}') THEN 'year'
        ELSE 'other'
    END AS shape
    FROM vals
)
SELECT s.column_name, s.shape, count(*) AS rows, count(*) FILTER (WHERE d.parsed IS NULL) AS unparsed
FROM shaped AS s LEFT JOIN dates AS d ON d.t = s.t
GROUP BY s.column_name, s.shape
