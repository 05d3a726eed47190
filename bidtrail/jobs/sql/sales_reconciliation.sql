SELECT house_id, sale_month, count(*) AS sold_lots, sum(hammer_price)::DECIMAL(38, 4) AS sold_value,
       count(*) FILTER (match_type IN ('strict', 'relaxed', 'unmatched')) AS tracked_lots,
       count(*) FILTER (match_type = 'winning') AS filled_lots,
       count(*) FILTER (match_type = 'synthetic') AS synthetic_lots,
       count(*) FILTER (match_type IS NULL) AS missing_lots,
       sum(if(match_type IS NULL, hammer_price, 0))::DECIMAL(38, 4) AS missing_value
FROM extract_auction_lots
LEFT JOIN (SELECT house_id, lot_id, match_type FROM winning_bids WHERE winning_sign = 'win') USING (house_id, lot_id)
WHERE hammer_price IS NOT NULL
GROUP BY ALL
