-- Surplus rows per id column, per load and for the whole table (NULL timestamp).
WITH ids AS (
    SELECT 'app_listing' AS table_name, "timestamp", CAST(appid AS VARCHAR) AS id FROM app_listing
    UNION ALL SELECT 'store_responses', "timestamp", app_key FROM store_responses
    UNION ALL SELECT 'stats_responses', "timestamp", CAST(appid AS VARCHAR) FROM stats_responses
    UNION ALL SELECT 'archive_apps', "timestamp", CAST(appid AS VARCHAR) FROM archive_apps
),
g AS (
    SELECT table_name, "timestamp", count(id) AS keyed, count(DISTINCT id) AS distinct_ids
    FROM ids GROUP BY table_name, "timestamp"
    UNION ALL
    SELECT table_name, NULL, count(id), count(DISTINCT id) FROM ids GROUP BY table_name
)
SELECT table_name, "timestamp", keyed, distinct_ids, keyed - distinct_ids AS surplus FROM g
