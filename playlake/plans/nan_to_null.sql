-- Player-count rows with NaN counts as NULL.
SELECT member, "Time", "timestamp", input,
       CASE WHEN lower(CAST("Playercount" AS VARCHAR)) = 'nan' THEN NULL ELSE "Playercount" END AS player_count
FROM player_counts
