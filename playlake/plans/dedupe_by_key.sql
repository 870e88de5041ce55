-- One row per archive app id: latest load, then first by the other columns (NULLs first).
SELECT appid, name, developer, kind, "release", price, "timestamp", input FROM (
    SELECT *, row_number() OVER (
        PARTITION BY appid
        ORDER BY "timestamp" DESC, name ASC NULLS FIRST, developer ASC NULLS FIRST, kind ASC NULLS FIRST,
                 "release" ASC NULLS FIRST, price ASC NULLS FIRST, input ASC NULLS FIRST
    ) AS rn
    FROM archive_apps WHERE appid IS NOT NULL
) WHERE rn = 1
