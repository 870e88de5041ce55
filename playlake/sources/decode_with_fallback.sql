-- Each non-archive landing file decoded as UTF-8 when all of it is valid UTF-8, else as
-- Latin-1 (each byte to the code point of the same value), with its length in code points.
WITH f AS (
    SELECT path, content, try(decode(content)) AS utf8
    FROM landing_files WHERE NOT suffix(path, '.zip')
),
t AS (
    SELECT path, utf8,
           CASE WHEN utf8 IS NOT NULL THEN utf8 ELSE array_to_string(
               [chr(CAST('0x' || substr(hex(content), 2 * i + 1, 2) AS INTEGER)) FOR i IN range(octet_length(content))],
               '') END AS text
    FROM f
)
SELECT path, CASE WHEN utf8 IS NOT NULL THEN 'utf-8' ELSE 'latin-1' END AS encoding,
       CAST(length(text) AS BIGINT) AS chars, text
FROM t
