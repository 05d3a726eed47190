SELECT currency, any_value(euro_rate) AS euro_rate
FROM currency_rates
WHERE currency <> '' AND euro_rate IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT euro_rate) = 1
