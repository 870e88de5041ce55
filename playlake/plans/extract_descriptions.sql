-- Category and genre descriptions of every valid store answer, with list lengths.
SELECT app_key, "timestamp",
       coalesce([c.description FOR c IN data.categories], CAST([] AS VARCHAR[])) AS categories,
       coalesce([g.description FOR g IN data.genres], CAST([] AS VARCHAR[])) AS genres,
       CAST(coalesce(len(data.categories), 0) AS INTEGER) AS category_count,
       CAST(coalesce(len(data.genres), 0) AS INTEGER) AS genre_count,
       CAST(coalesce(len(data.dlc), 0) AS INTEGER) AS dlcs_count
FROM store_responses WHERE success AND data IS NOT NULL
