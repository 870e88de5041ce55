-- Each app's statistics per load: one row per (appid, load stamp); copies inside a load
-- collapse to the record from the first landing input, then the smallest values.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY appid, "timestamp"
        ORDER BY input NULLS FIRST, positive NULLS FIRST, negative NULLS FIRST, userscore NULLS FIRST,
                 ccu NULLS FIRST, average_forever NULLS FIRST, median_forever NULLS FIRST, owners NULLS FIRST
    ) AS rn
    FROM stats_responses WHERE appid IS NOT NULL
),
r AS (SELECT *, string_split(replace(replace(owners, ' ', ''), ',', ''), '..') AS parts FROM ranked WHERE rn = 1)
SELECT appid, "timestamp", positive, negative, userscore, ccu, average_forever, median_forever,
       CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS min_owners,
       CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS max_owners
FROM r
