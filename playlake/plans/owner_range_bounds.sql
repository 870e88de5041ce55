-- Every distinct owner-range text split into lower and upper owner counts.
WITH o AS (
    SELECT DISTINCT owners, string_split(replace(replace(owners, ' ', ''), ',', ''), '..') AS parts
    FROM stats_responses WHERE owners IS NOT NULL
)
SELECT owners,
       CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS min_owners,
       CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS max_owners
FROM o
