-- App id of every statistics record that has one.
SELECT appid FROM stats_responses WHERE appid IS NOT NULL
