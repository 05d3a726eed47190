WITH relabelled AS (
    SELECT house_id, currency AS sent,
           CASE house_id WHEN 103 THEN 'DKK' WHEN 106 THEN 'EUR' ELSE sent END AS currency
    FROM extract_tracked_bids
)
SELECT house_id, currency, count(*) AS bid_rows,
       count(*) FILTER (sent IS DISTINCT FROM currency) AS corrected_rows, count(euro_rate) > 0 AS has_rate,
       count(currency) OVER (PARTITION BY house_id) AS house_currencies
FROM relabelled
LEFT JOIN load_currency_rates USING (currency)
GROUP BY house_id, currency
