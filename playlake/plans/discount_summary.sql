-- Per app: recorded days, discounted days, deepest discount and lowest final price.
WITH ph AS (
    WITH rows AS (
        SELECT *,
               CASE WHEN regexp_full_match(split_part(regexp_extract(member, '[^/]*$'), '.', 1), '[0-9]+')
                    THEN TRY_CAST(split_part(regexp_extract(member, '[^/]*$'), '.', 1) AS BIGINT) END AS k
        FROM price_points
    ),
    kept AS (
        SELECT r.* FROM rows AS r
        JOIN (SELECT input, k, max("timestamp") AS ts FROM rows WHERE k IS NOT NULL GROUP BY input, k) AS l
          ON r.input = l.input AND r.k = l.k AND r."timestamp" = l.ts
    ),
    apps AS (
        SELECT * FROM (
            SELECT app_key, data AS d,
                   CASE WHEN regexp_full_match(app_key, '[0-9]+') THEN TRY_CAST(app_key AS BIGINT) END AS k,
                   row_number() OVER (PARTITION BY app_key ORDER BY "timestamp" DESC) AS rn
            FROM store_responses WHERE success
        ) WHERE rn = 1 AND k IS NOT NULL
    ),
    texts AS (
        SELECT d.release_date.date AS t FROM apps UNION SELECT "Date" FROM kept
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
        a.d.name AS name,
        a.d.type AS type,
        a.d.store_appid AS app_id,
        rd.parsed AS release_date,
        CAST((a.d.price_overview.final / 100) / r.units_per_usd AS FLOAT) AS initial_usd_price,
        pd.parsed AS date,
        k."Initialprice" AS initial_day_price,
        k."Finalprice" AS final_day_price,
        k."Discount" AS discount_percentage
    FROM kept AS k
    JOIN apps AS a ON a.k = k.k
    LEFT JOIN currency_rates AS r ON r.currency = a.d.price_overview.currency
    LEFT JOIN dates AS rd ON rd.t = a.d.release_date.date
    LEFT JOIN dates AS pd ON pd.t = k."Date"
),
m AS (
    SELECT app_id, date,
           CASE WHEN lower(CAST(discount_percentage AS VARCHAR)) <> 'nan' THEN discount_percentage END AS discount,
           CASE WHEN lower(CAST(final_day_price AS VARCHAR)) <> 'nan' THEN final_day_price END AS price
    FROM ph
)
SELECT app_id, count(DISTINCT date) AS days,
       count(DISTINCT date) FILTER (WHERE discount > 0) AS discounted_days,
       max(discount) AS max_discount, min(price) AS min_final_price
FROM m GROUP BY app_id
