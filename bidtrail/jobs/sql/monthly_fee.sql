WITH sold AS (
    SELECT house_id, house_name, sale_month AS report_month,
           (sum(hammer_price) FILTER (winning_sign = 'win'))::DECIMAL(38, 4) AS month_hammer,
           coalesce(
               sum(hammer_price_eur) FILTER (winning_sign = 'win'), if(bool_or(winning_sign = 'not_win'), 0, NULL)
           ) AS month_hammer_eur
    FROM winning_bids
    GROUP BY ALL
)
SELECT *,
       round(CASE
           WHEN pricing_type = 'Percent' THEN month_hammer_eur * rate
           WHEN pricing_type = 'Fixed' THEN fixed_fee_eur
           WHEN pricing_type = 'Hybrid' AND month_hammer_eur * rate + min_fee_eur IS NOT NULL
               THEN greatest(month_hammer_eur * rate, min_fee_eur)
       END, 2) AS fee_eur
FROM sold
LEFT JOIN load_house_pricing USING (house_id)
