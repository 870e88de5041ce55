-- Each unbroken run of discounted days, with the mean player count in it and in the week before.
WITH sale_days AS (
    SELECT app_id, CAST(date AS DATE) AS day, max(discount_percentage) AS discount
    FROM @price_history
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND discount_percentage > 0 AND NOT isnan(discount_percentage)
    GROUP BY ALL
),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY app_id ORDER BY day) AS INTEGER) AS run FROM sale_days
),
sales AS (
    SELECT app_id, min(day) AS first_day, max(day) AS last_day, max(discount) AS max_discount
    FROM runs GROUP BY app_id, run
),
players AS (
    SELECT app_id, CAST(date AS DATE) AS day, player_count FROM @player_count_history
    WHERE app_id IS NOT NULL AND date IS NOT NULL
),
means AS (
    SELECT s.*,
        (SELECT avg(p.player_count) FROM players AS p
         WHERE p.app_id = s.app_id AND p.day >= s.first_day - 7 AND p.day < s.first_day
           AND NOT EXISTS (SELECT 1 FROM sale_days AS o WHERE o.app_id = p.app_id AND o.day = p.day)) AS players_before,
        (SELECT avg(p.player_count) FROM players AS p
         WHERE p.app_id = s.app_id AND p.day BETWEEN s.first_day AND s.last_day) AS players_during
    FROM sales AS s
)
SELECT app_id, first_day, last_day, max_discount, players_before, players_during,
       CASE WHEN players_before <> 0 THEN players_during / players_before END AS lift
FROM means
