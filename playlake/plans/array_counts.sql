-- List lengths per successful answer, NULL lists counted as 0.
SELECT app_key, "timestamp",
       CAST(coalesce(len(data.dlc), 0) AS INTEGER) AS dlc_count,
       CAST(coalesce(len(data.developers), 0) AS INTEGER) AS developers_count,
       CAST(coalesce(len(data.publishers), 0) AS INTEGER) AS publishers_count,
       CAST(coalesce(len(data.categories), 0) AS INTEGER) AS categories_count,
       CAST(coalesce(len(data.genres), 0) AS INTEGER) AS genres_count
FROM store_responses WHERE success
