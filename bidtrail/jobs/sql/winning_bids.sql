WITH decided AS (FROM reduce_wins UNION ALL FROM synthetic_wins),
charged AS (
    SELECT *, if(winning_sign = 'win', buyers_premium + commission, NULL)::DECIMAL(20, 6) AS total_commission
    FROM decided
)
SELECT charged.* REPLACE (
           round(buyers_premium, 2)::DECIMAL(20, 2) AS buyers_premium,
           round(commission, 2)::DECIMAL(20, 2) AS commission
       ),
       if(winning_sign = 'win', round(hammer_price * 0.015, 2), NULL)::DECIMAL(20, 2) AS house_commission,
       round(initial_price::DECIMAL(24, 2) * euro_rate, 4)::DECIMAL(24, 4) AS initial_price_eur,
       round(total_commission * euro_rate, 4)::DECIMAL(24, 4) AS total_commission_eur
FROM charged
LEFT JOIN load_currency_rates USING (currency)
