-- Landing files by fetch-run snapshot and dataset.
SELECT path,
       regexp_extract(path, 'landing/([^/]+)', 1) AS snapshot,
       CASE WHEN string_split(path, '/')[-2] IN ('store_details', 'stats_details') THEN string_split(path, '/')[-2]
            ELSE split_part(regexp_extract(path, '[^/]*$'), '.', 1) END AS dataset,
       regexp_extract(path, '[^/]*$') AS file_name,
       "modificationTime" AS modified,
       length AS bytes
FROM landing_files
