-- Every distinct required-age text read leniently as an integer.
SELECT DISTINCT data.required_age AS required_age,
       CASE WHEN regexp_full_match(data.required_age, '[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*')
            THEN TRY_CAST(regexp_extract(data.required_age, '^[ \t]*([+-]?[0-9]+)', 1) AS INTEGER) END AS age
FROM store_responses WHERE data.required_age IS NOT NULL
