-- The first five records of every landed JSON document (app lists: their first five apps),
-- with their top-level keys.
WITH f AS (
    SELECT path, CASE WHEN try(decode(content)) IS NOT NULL THEN try(decode(content)) ELSE array_to_string(
               [chr(CAST('0x' || substr(hex(content), 2 * i + 1, 2) AS INTEGER)) FOR i IN range(octet_length(content))],
               '') END AS text
    FROM landing_files WHERE suffix(path, '.json')
),
docs AS (SELECT path, CAST(text AS JSON) AS j FROM f WHERE json_valid(text)),
lists AS (
    SELECT path, CAST(json_extract(j, '$.applist.apps') AS JSON[]) AS elems FROM docs WHERE suffix(path, 'applist.json')
    UNION ALL
    SELECT path, CAST(j AS JSON[]) FROM docs WHERE NOT suffix(path, 'applist.json') AND json_type(j) = 'ARRAY'
),
items AS (
    SELECT path, CAST(r.i AS INTEGER) AS position, elems[r.i + 1] AS e
    FROM lists, range(least(coalesce(len(elems), 0), 5)) AS r(i)
    UNION ALL
    SELECT path, 0, j FROM docs WHERE NOT suffix(path, 'applist.json') AND json_type(j) <> 'ARRAY'
)
SELECT path, position, CASE WHEN json_type(e) = 'OBJECT' THEN json_keys(e) ELSE CAST([] AS VARCHAR[]) END AS keys
FROM items
