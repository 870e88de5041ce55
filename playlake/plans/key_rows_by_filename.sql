-- Per history member: the app id in its file name, its rows over all loads and its loads.
WITH h AS (
    SELECT 'price_points' AS source, input, member, "timestamp" FROM price_points
    UNION ALL
    SELECT 'player_counts', input, member, "timestamp" FROM player_counts
)
SELECT source, input, member,
       CASE WHEN regexp_full_match(split_part(regexp_extract(member, '[^/]*$'), '.', 1), '[0-9]+')
            THEN TRY_CAST(split_part(regexp_extract(member, '[^/]*$'), '.', 1) AS BIGINT) END AS appid,
       count(*) AS rows, CAST(count(DISTINCT "timestamp") AS INTEGER) AS loads
FROM h GROUP BY source, input, member
