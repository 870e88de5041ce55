-- One row per listed app of every landed app list, repeats kept.
WITH f AS (
    SELECT path, CASE WHEN try(decode(content)) IS NOT NULL THEN try(decode(content)) ELSE array_to_string(
               [chr(CAST('0x' || substr(hex(content), 2 * i + 1, 2) AS INTEGER)) FOR i IN range(octet_length(content))],
               '') END AS text
    FROM landing_files WHERE suffix(path, 'applist.json')
),
apps AS (
    SELECT path, CAST(json_extract(text, '$.applist.apps') AS JSON[]) AS apps
    FROM f WHERE json_valid(text)
)
SELECT path, CAST(json_extract(e, '$.appid') AS BIGINT) AS appid, json_extract_string(e, '$.name') AS name
FROM apps, unnest(apps) AS u(e)
