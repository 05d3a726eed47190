SELECT house_id, user_source, count(DISTINCT user_id) AS winners, count(*) AS won_lots,
       sum(won.hammer_price)::DECIMAL(38, 4) AS won_value,
       coalesce(sum(won.hammer_price_eur), 0) AS won_value_eur,
       ((200 * won_lots + winners) // nullif(2 * winners, 0)) / 100 AS avg_won_lots_per_user,
       coalesce(sum(buyers_premium), 0)::DECIMAL(38, 4) AS buyers_premium,
       coalesce(sum(commission), 0)::DECIMAL(38, 4) AS commission,
       coalesce(sum(buyers_premium + commission), 0)::DECIMAL(38, 4) AS total_commission,
       coalesce(sum(total_commission_eur), 0) AS total_commission_eur,
       coalesce(sum(price_increment), 0)::DECIMAL(38, 4) AS price_increment,
       coalesce(sum(price_increment_eur), 0) AS price_increment_eur
FROM reported_wins won
JOIN lot_focus_increment USING (house_id, lot_id)
GROUP BY house_id, user_source
