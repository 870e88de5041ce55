-- The app dimension as it stood after load 20241001120045: app_details over
-- the store and statistics rows stamped at or before it.
WITH ok AS (
    SELECT app_key, "timestamp" AS ts, data AS d
    FROM store_responses
    WHERE success AND data.store_appid IS NOT NULL AND "timestamp" <= '20241001120045'
),
win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY d.store_appid
            ORDER BY ts DESC, (app_key = CAST(d.store_appid AS VARCHAR)) DESC, app_key
        ) AS rn
        FROM ok
    ) WHERE rn = 1
),
st AS (
    SELECT appid, positive, negative, userscore,
           string_split(replace(replace(owners, ' ', ''), ',', ''), '..') AS parts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY "timestamp" DESC) AS rn
        FROM stats_responses WHERE appid IS NOT NULL AND "timestamp" <= '20241001120045'
    ) WHERE rn = 1
),
texts AS (
    SELECT DISTINCT d.release_date.date AS t FROM win
),
dates AS (
    SELECT t, CASE WHEN year(p) = 0 THEN NULL ELSE p END AS parsed FROM (
        SELECT t, CASE
            WHEN lower(t) IN ('coming soon', 'to be announced') THEN NULL
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match(t, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}') THEN try_strptime(t, '%d %b, %Y')
            WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(t, '%b %d, %Y')
            WHEN regexp_full_match(t, '[A-Za-z]{3} [0-9]{4}') THEN try_strptime(t, '%b %Y')
            WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{4}') THEN try_strptime(t, '%B %Y')
            WHEN regexp_full_match(t, 'Q[1-4] [0-9]{4}') THEN make_timestamp(CAST(substr(t, 4, 4) AS BIGINT), CAST(substr(t, 2, 1) AS BIGINT) * 3 - 2, 1, 0, 0, 0)
            WHEN regexp_full_match(t, '[0-9]{4}') THEN make_timestamp(CAST(t AS BIGINT), 1, 1, 0, 0, 0)
        END AS p
        FROM texts WHERE t IS NOT NULL
    )
)
SELECT
    w.d.name AS name,
    w.d.type AS type,
    CAST(coalesce(len(w.d.dlc), 0) AS INTEGER) AS dlcs_count,
    w.d.store_appid AS app_id,
    w.d.is_free AS is_free,
    CASE WHEN regexp_full_match(w.d.required_age, '[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*')
         THEN TRY_CAST(regexp_extract(w.d.required_age, '^[ \t]*([+-]?[0-9]+)', 1) AS INTEGER) END AS required_age,
    w.d.website IS NOT NULL AS has_website,
    w.d.about_the_game IS NOT NULL AS has_about_the_game,
    w.d.short_description IS NOT NULL AS has_short_description,
    w.d.detailed_description IS NOT NULL AS has_detailed_description,
    w.d.metacritic.score AS metacritic_score,
    w.d.developers AS developers,
    w.d.publishers AS publishers,
    coalesce([c.description FOR c IN w.d.categories], CAST([] AS VARCHAR[])) AS categories,
    coalesce([g.description FOR g IN w.d.genres], CAST([] AS VARCHAR[])) AS genres,
    w.d.release_date.coming_soon AS is_coming_soon,
    dt.parsed AS release_date,
    CAST((w.d.price_overview.final / 100) / r.units_per_usd AS FLOAT) AS usd_price,
    st.positive AS positives_reviews,
    st.negative AS negatives_reviews,
    st.userscore AS users_score,
    CASE WHEN regexp_full_match(st.parts[1], '[+-]?[0-9]+') THEN TRY_CAST(st.parts[1] AS INTEGER) END AS min_owners,
    CASE WHEN regexp_full_match(st.parts[2], '[+-]?[0-9]+') THEN TRY_CAST(st.parts[2] AS INTEGER) END AS max_owners
FROM win AS w
LEFT JOIN dates AS dt ON dt.t = w.d.release_date.date
LEFT JOIN currency_rates AS r ON r.currency = w.d.price_overview.currency
LEFT JOIN st ON st.appid = CASE WHEN regexp_full_match(w.app_key, '[0-9]+') THEN TRY_CAST(w.app_key AS BIGINT) END
