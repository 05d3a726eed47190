SELECT category_name, price_tier, count(*) AS won_lots, coalesce(sum(hammer_price_eur), 0) AS won_value_eur,
       count(*) FILTER (bidder_source = 'focus') AS focus_won_lots,
       coalesce(sum(hammer_price_eur) FILTER (bidder_source = 'focus'), 0) AS focus_won_value_eur,
       focus_won_value_eur::DOUBLE / nullif(won_value_eur, 0)::DOUBLE AS focus_value_share
FROM winning_bids_with_price_tier
WHERE winning_sign = 'win' AND sale_month NOT IN ('2025-06', '2025-07')
GROUP BY category_name, price_tier
