-- Both histories joined to one row per app and day, with the last known price carried forward.
WITH prices AS (
    SELECT app_id, CAST(date AS DATE) AS day,
           min(final_day_price) FILTER (NOT isnan(final_day_price)) AS price,
           max(discount_percentage) FILTER (NOT isnan(discount_percentage)) AS discount
    FROM @price_history
    WHERE app_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
players AS (
    SELECT app_id, CAST(date AS DATE) AS day, max(player_count) AS peak
    FROM @player_count_history
    WHERE app_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
days AS (SELECT app_id, day FROM prices UNION SELECT app_id, day FROM players),
known AS (SELECT * FROM prices WHERE price IS NOT NULL)
SELECT d.app_id, d.day, k.price, k.day AS price_day, k.discount, p.peak AS peak_players
FROM days AS d
ASOF LEFT JOIN known AS k ON k.app_id = d.app_id AND k.day <= d.day
LEFT JOIN players AS p ON p.app_id = d.app_id AND p.day = d.day
