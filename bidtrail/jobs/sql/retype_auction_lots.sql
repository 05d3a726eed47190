SELECT * REPLACE (
    round(hammer_price)::BIGINT AS hammer_price, round(initial_price)::BIGINT AS initial_price,
    buyers_premium::DOUBLE AS buyers_premium, commission::DOUBLE AS commission
)
FROM extract_auction_lots
