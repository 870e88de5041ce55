-- The 100 most played apps of every month, with their ranks in the month before.
WITH peaks AS (
    SELECT app_id, CAST(date_trunc('month', date) AS DATE) AS month, max(player_count) AS peak
    FROM @player_count_history
    WHERE app_id IS NOT NULL AND date IS NOT NULL AND player_count IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY peak DESC, app_id) AS INTEGER) AS rank FROM peaks
)
SELECT r.month, r.rank, r.app_id, a.name, r.peak, b.rank AS previous_rank
FROM ranked AS r
LEFT JOIN ranked AS b ON b.app_id = r.app_id AND b.month = r.month - INTERVAL 1 MONTH
LEFT JOIN @app_details AS a ON a.app_id = r.app_id
WHERE r.rank <= 100
