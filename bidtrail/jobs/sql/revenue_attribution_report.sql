WITH years AS (
    SELECT house_id, house_name, value_tier, coalesce(sum(month_hammer_eur), 0) AS hammer_eur,
           coalesce(sum(fee_eur), 0)::DECIMAL(38, 4) AS fee_eur, sum(focus_hammer_eur) AS focus_hammer_eur,
           sum(price_increment_eur) AS price_increment_eur, sum(clicks)::BIGINT AS clicks,
           count(*) - count(fee_eur) AS months_without_fee
    FROM fee_report
    WHERE report_month NOT IN ('2025-06', '2025-07')
    GROUP BY ALL
)
SELECT *, focus_hammer_eur::DOUBLE / nullif(hammer_eur, 0)::DOUBLE AS focus_value_share,
       price_increment_eur::DOUBLE / nullif(clicks, 0) AS increment_per_click,
       price_increment_eur::DOUBLE / nullif(fee_eur, 0)::DOUBLE AS increment_per_fee
FROM years
