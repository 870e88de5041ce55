-- Each app priced together with the add-ons that its winning store answer lists.
WITH apps AS (
    SELECT app_id, name, CASE WHEN usd_price IS NULL AND is_free THEN 0 ELSE CAST(usd_price AS DOUBLE) END AS price
    FROM @app_details
),
win AS (
    SELECT data.store_appid AS app_id, data.dlc AS dlc FROM store_responses
    WHERE success AND data.store_appid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY data.store_appid
        ORDER BY "timestamp" DESC, (app_key = CAST(data.store_appid AS VARCHAR)) DESC, app_key
    ) = 1
),
addons AS (SELECT DISTINCT app_id, unnest(dlc) AS addon FROM win),
parts AS (
    SELECT app_id, addon FROM addons WHERE addon <> app_id
    UNION ALL SELECT DISTINCT app_id, app_id FROM addons WHERE addon <> app_id
)
SELECT p.app_id, any_value(own.name) AS name, CAST(count(*) - 1 AS INTEGER) AS addons,
       CAST(count(*) - count(a.price) AS INTEGER) AS unpriced, sum(a.price) AS complete_usd_price
FROM parts AS p
JOIN apps AS own ON own.app_id = p.app_id
LEFT JOIN apps AS a ON a.app_id = p.addon
GROUP BY p.app_id
