-- Every distinct (currency, final) store price converted to US dollars.
WITH p AS (
    SELECT DISTINCT data.price_overview.currency AS currency, data.price_overview.final AS final
    FROM store_responses WHERE data.price_overview IS NOT NULL
)
SELECT p.currency, p.final, CAST((p.final / 100) / r.units_per_usd AS FLOAT) AS usd_price
FROM p LEFT JOIN currency_rates AS r ON r.currency = p.currency
