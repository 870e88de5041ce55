-- Per store price currency: answers, NULL prices, rate presence and unconvertible prices.
SELECT p.currency, count(*) AS responses,
       count(*) FILTER (WHERE p.final IS NULL) AS null_final,
       bool_or(r.currency IS NOT NULL) AS has_rate,
       count(*) FILTER (WHERE CAST((p.final / 100) / r.units_per_usd AS FLOAT) IS NULL) AS unconvertible
FROM (SELECT data.price_overview.currency AS currency, data.price_overview.final AS final
      FROM store_responses WHERE data.price_overview IS NOT NULL) AS p
LEFT JOIN currency_rates AS r ON r.currency = p.currency
GROUP BY p.currency
