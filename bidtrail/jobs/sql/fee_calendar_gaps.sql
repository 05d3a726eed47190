WITH due AS (
    SELECT house_id, unnest(range(1, 13)) AS number
    FROM load_house_pricing
    WHERE pricing_type = 'Fixed' OR (pricing_type = 'Hybrid' AND house_id NOT IN (118, 119, 125, 131))
    UNION
    SELECT 119, unnest([3, 5, 7])
)
SELECT house_id, (SELECT max(house_name) FROM winning_bids WHERE winning_bids.house_id = due.house_id) AS house_name,
       report_month, 0::DECIMAL(38, 4) AS month_hammer, 0::DECIMAL(38, 4) AS month_hammer_eur,
       terms.* EXCLUDE (house_id),
       (CASE pricing_type WHEN 'Fixed' THEN fixed_fee_eur WHEN 'Hybrid' THEN min_fee_eur END)::DECIMAL(38, 2)
           AS fee_eur
FROM (SELECT house_id, printf('2025-%02d', number) AS report_month FROM due) due
ANTI JOIN monthly_fee USING (house_id, report_month)
LEFT JOIN load_house_pricing terms USING (house_id)
