-- History rows repeated loads add, and those the latest-load rule drops, per (source, input, app).
WITH h AS (
    SELECT 'price_points' AS source, input, "timestamp", member, "Date" AS date_text,
           CASE WHEN regexp_full_match(split_part(regexp_extract(member, '[^/]*$'), '.', 1), '[0-9]+') THEN TRY_CAST(split_part(regexp_extract(member, '[^/]*$'), '.', 1) AS BIGINT) END AS appid
    FROM price_points
    UNION ALL
    SELECT 'player_counts', input, "timestamp", member, "Time",
           CASE WHEN regexp_full_match(split_part(regexp_extract(member, '[^/]*$'), '.', 1), '[0-9]+') THEN TRY_CAST(split_part(regexp_extract(member, '[^/]*$'), '.', 1) AS BIGINT) END
    FROM player_counts
),
k AS (SELECT * FROM h WHERE appid IS NOT NULL),
latest AS (SELECT source, input, appid, max("timestamp") AS ts, count(DISTINCT "timestamp") AS loads, count(*) AS rows FROM k GROUP BY ALL),
kept AS (
    SELECT k.source, k.input, k.appid, count(*) AS kept_rows,
           count(DISTINCT (k.member, k.date_text)) AS texts
    FROM k JOIN latest AS l ON k.source = l.source AND k.input = l.input AND k.appid = l.appid AND k."timestamp" = l.ts
    GROUP BY ALL
)
SELECT l.source, l.input, l.appid, CAST(l.loads AS INTEGER) AS loads, l.rows, kept.kept_rows,
       l.rows - kept.kept_rows AS dropped_rows, kept.kept_rows - kept.texts AS repeats
FROM latest AS l JOIN kept ON kept.source = l.source AND kept.input = l.input AND kept.appid = l.appid
