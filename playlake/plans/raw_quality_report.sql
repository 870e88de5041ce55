-- Per top-level column of the six raw tables: rows, NULLs, empty texts, NaNs and distinct values.
SELECT 'app_listing' AS table_name, 'appid' AS column_name, count(*) AS rows, count(*) - count("appid") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "appid") AS distinct_values
FROM app_listing
UNION ALL
SELECT 'app_listing' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count("name") AS nulls,
       count(*) FILTER (WHERE "name" = '') AS empties, 0 AS nans, count(DISTINCT "name") AS distinct_values
FROM app_listing
UNION ALL
SELECT 'app_listing' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM app_listing
UNION ALL
SELECT 'app_listing' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM app_listing
UNION ALL
SELECT 'store_responses' AS table_name, 'app_key' AS column_name, count(*) AS rows, count(*) - count("app_key") AS nulls,
       count(*) FILTER (WHERE "app_key" = '') AS empties, 0 AS nans, count(DISTINCT "app_key") AS distinct_values
FROM store_responses
UNION ALL
SELECT 'store_responses' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM store_responses
UNION ALL
SELECT 'store_responses' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM store_responses
UNION ALL
SELECT 'store_responses' AS table_name, 'success' AS column_name, count(*) AS rows, count(*) - count("success") AS nulls,
       0 AS empties, 0 AS nans, CAST(NULL AS BIGINT) AS distinct_values
FROM store_responses
UNION ALL
SELECT 'store_responses' AS table_name, 'data' AS column_name, count(*) AS rows, count(*) - count("data") AS nulls,
       0 AS empties, 0 AS nans, CAST(NULL AS BIGINT) AS distinct_values
FROM store_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'appid' AS column_name, count(*) AS rows, count(*) - count("appid") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "appid") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count("name") AS nulls,
       count(*) FILTER (WHERE "name" = '') AS empties, 0 AS nans, count(DISTINCT "name") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'developer' AS column_name, count(*) AS rows, count(*) - count("developer") AS nulls,
       count(*) FILTER (WHERE "developer" = '') AS empties, 0 AS nans, count(DISTINCT "developer") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'publisher' AS column_name, count(*) AS rows, count(*) - count("publisher") AS nulls,
       count(*) FILTER (WHERE "publisher" = '') AS empties, 0 AS nans, count(DISTINCT "publisher") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'score_rank' AS column_name, count(*) AS rows, count(*) - count("score_rank") AS nulls,
       count(*) FILTER (WHERE "score_rank" = '') AS empties, 0 AS nans, count(DISTINCT "score_rank") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'positive' AS column_name, count(*) AS rows, count(*) - count("positive") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "positive") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'negative' AS column_name, count(*) AS rows, count(*) - count("negative") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "negative") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'userscore' AS column_name, count(*) AS rows, count(*) - count("userscore") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "userscore") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'owners' AS column_name, count(*) AS rows, count(*) - count("owners") AS nulls,
       count(*) FILTER (WHERE "owners" = '') AS empties, 0 AS nans, count(DISTINCT "owners") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'average_forever' AS column_name, count(*) AS rows, count(*) - count("average_forever") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "average_forever") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'average_2weeks' AS column_name, count(*) AS rows, count(*) - count("average_2weeks") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "average_2weeks") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'median_forever' AS column_name, count(*) AS rows, count(*) - count("median_forever") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "median_forever") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'ccu' AS column_name, count(*) AS rows, count(*) - count("ccu") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "ccu") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count("price") AS nulls,
       count(*) FILTER (WHERE "price" = '') AS empties, 0 AS nans, count(DISTINCT "price") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'initialprice' AS column_name, count(*) AS rows, count(*) - count("initialprice") AS nulls,
       count(*) FILTER (WHERE "initialprice" = '') AS empties, 0 AS nans, count(DISTINCT "initialprice") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'discount' AS column_name, count(*) AS rows, count(*) - count("discount") AS nulls,
       count(*) FILTER (WHERE "discount" = '') AS empties, 0 AS nans, count(DISTINCT "discount") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'languages' AS column_name, count(*) AS rows, count(*) - count("languages") AS nulls,
       count(*) FILTER (WHERE "languages" = '') AS empties, 0 AS nans, count(DISTINCT "languages") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'stats_responses' AS table_name, 'genre' AS column_name, count(*) AS rows, count(*) - count("genre") AS nulls,
       count(*) FILTER (WHERE "genre" = '') AS empties, 0 AS nans, count(DISTINCT "genre") AS distinct_values
FROM stats_responses
UNION ALL
SELECT 'archive_apps' AS table_name, 'appid' AS column_name, count(*) AS rows, count(*) - count("appid") AS nulls,
       0 AS empties, 0 AS nans, count(DISTINCT "appid") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count("name") AS nulls,
       count(*) FILTER (WHERE "name" = '') AS empties, 0 AS nans, count(DISTINCT "name") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'developer' AS column_name, count(*) AS rows, count(*) - count("developer") AS nulls,
       count(*) FILTER (WHERE "developer" = '') AS empties, 0 AS nans, count(DISTINCT "developer") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'kind' AS column_name, count(*) AS rows, count(*) - count("kind") AS nulls,
       count(*) FILTER (WHERE "kind" = '') AS empties, 0 AS nans, count(DISTINCT "kind") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'release' AS column_name, count(*) AS rows, count(*) - count("release") AS nulls,
       count(*) FILTER (WHERE "release" = '') AS empties, 0 AS nans, count(DISTINCT "release") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count("price") AS nulls,
       0 AS empties, count(*) FILTER (WHERE lower(CAST("price" AS VARCHAR)) = 'nan') AS nans, count(DISTINCT "price") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'archive_apps' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM archive_apps
UNION ALL
SELECT 'price_points' AS table_name, 'member' AS column_name, count(*) AS rows, count(*) - count("member") AS nulls,
       count(*) FILTER (WHERE "member" = '') AS empties, 0 AS nans, count(DISTINCT "member") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'Date' AS column_name, count(*) AS rows, count(*) - count("Date") AS nulls,
       count(*) FILTER (WHERE "Date" = '') AS empties, 0 AS nans, count(DISTINCT "Date") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'Initialprice' AS column_name, count(*) AS rows, count(*) - count("Initialprice") AS nulls,
       0 AS empties, count(*) FILTER (WHERE lower(CAST("Initialprice" AS VARCHAR)) = 'nan') AS nans, count(DISTINCT "Initialprice") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'Finalprice' AS column_name, count(*) AS rows, count(*) - count("Finalprice") AS nulls,
       0 AS empties, count(*) FILTER (WHERE lower(CAST("Finalprice" AS VARCHAR)) = 'nan') AS nans, count(DISTINCT "Finalprice") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'Discount' AS column_name, count(*) AS rows, count(*) - count("Discount") AS nulls,
       0 AS empties, count(*) FILTER (WHERE lower(CAST("Discount" AS VARCHAR)) = 'nan') AS nans, count(DISTINCT "Discount") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM price_points
UNION ALL
SELECT 'price_points' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM price_points
UNION ALL
SELECT 'player_counts' AS table_name, 'member' AS column_name, count(*) AS rows, count(*) - count("member") AS nulls,
       count(*) FILTER (WHERE "member" = '') AS empties, 0 AS nans, count(DISTINCT "member") AS distinct_values
FROM player_counts
UNION ALL
SELECT 'player_counts' AS table_name, 'Time' AS column_name, count(*) AS rows, count(*) - count("Time") AS nulls,
       count(*) FILTER (WHERE "Time" = '') AS empties, 0 AS nans, count(DISTINCT "Time") AS distinct_values
FROM player_counts
UNION ALL
SELECT 'player_counts' AS table_name, 'Playercount' AS column_name, count(*) AS rows, count(*) - count("Playercount") AS nulls,
       0 AS empties, count(*) FILTER (WHERE lower(CAST("Playercount" AS VARCHAR)) = 'nan') AS nans, count(DISTINCT "Playercount") AS distinct_values
FROM player_counts
UNION ALL
SELECT 'player_counts' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) - count("timestamp") AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties, 0 AS nans, count(DISTINCT "timestamp") AS distinct_values
FROM player_counts
UNION ALL
SELECT 'player_counts' AS table_name, 'input' AS column_name, count(*) AS rows, count(*) - count("input") AS nulls,
       count(*) FILTER (WHERE "input" = '') AS empties, 0 AS nans, count(DISTINCT "input") AS distinct_values
FROM player_counts
