-- Row count, top-level column count and emptiness of every table.
SELECT 'app_listing' AS table_name, count(*) AS rows, 4 AS columns, count(*) = 0 AS is_empty FROM app_listing
UNION ALL SELECT 'store_responses', count(*), 5, count(*) = 0 FROM store_responses
UNION ALL SELECT 'stats_responses', count(*), 20, count(*) = 0 FROM stats_responses
UNION ALL SELECT 'price_points', count(*), 7, count(*) = 0 FROM price_points
UNION ALL SELECT 'player_counts', count(*), 5, count(*) = 0 FROM player_counts
UNION ALL SELECT 'archive_apps', count(*), 8, count(*) = 0 FROM archive_apps
UNION ALL SELECT 'landing_files', count(*), 4, count(*) = 0 FROM landing_files
UNION ALL SELECT 'fetch_log', count(*), 9, count(*) = 0 FROM fetch_log
UNION ALL SELECT 'currency_rates', count(*), 2, count(*) = 0 FROM currency_rates
