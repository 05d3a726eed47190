WITH terms AS (
    SELECT DISTINCT * REPLACE (nullif(pricing_type, '') AS pricing_type, nullif(currency, '') AS currency)
    FROM house_pricing
    WHERE house_id IS NOT NULL
)
SELECT house_id, pricing_type, rate,
       min_fee, round(min_fee::DECIMAL(24, 2) * euro_rate, 2)::DECIMAL(20, 2) AS min_fee_eur,
       fixed_fee, round(fixed_fee::DECIMAL(24, 2) * euro_rate, 2)::DECIMAL(20, 2) AS fixed_fee_eur,
       currency AS fee_currency
FROM terms
LEFT JOIN load_currency_rates USING (currency)
QUALIFY count(*) OVER (PARTITION BY house_id) = 1
