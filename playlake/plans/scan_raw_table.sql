-- Rows per (raw table, load stamp, input).
SELECT 'app_listing' AS table_name, "timestamp", input, count(*) AS rows FROM app_listing GROUP BY ALL
UNION ALL SELECT 'store_responses', "timestamp", input, count(*) FROM store_responses GROUP BY ALL
UNION ALL SELECT 'stats_responses', "timestamp", input, count(*) FROM stats_responses GROUP BY ALL
UNION ALL SELECT 'archive_apps', "timestamp", input, count(*) FROM archive_apps GROUP BY ALL
UNION ALL SELECT 'price_points', "timestamp", input, count(*) FROM price_points GROUP BY ALL
UNION ALL SELECT 'player_counts', "timestamp", input, count(*) FROM player_counts GROUP BY ALL
