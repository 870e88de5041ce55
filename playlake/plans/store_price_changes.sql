-- Each app's store price versions across loads: one row per change of currency or final price.
WITH rows AS (
    SELECT data.store_appid AS app_id, "timestamp" AS ts, app_key,
           data.price_overview.currency AS currency, data.price_overview.final AS final
    FROM store_responses WHERE success AND data.store_appid IS NOT NULL
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY app_id, ts ORDER BY (app_key = CAST(app_id AS VARCHAR)) DESC, app_key
        ) AS rn FROM rows
    ) WHERE rn = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1
              OR lag(currency) OVER w IS DISTINCT FROM currency
              OR lag(final) OVER w IS DISTINCT FROM final AS starts
    FROM kept WINDOW w AS (PARTITION BY app_id ORDER BY ts)
),
starts AS (SELECT * FROM marked WHERE starts)
SELECT app_id, ts AS valid_from, lead(ts) OVER (PARTITION BY app_id ORDER BY ts) AS valid_to, currency, final
FROM starts
