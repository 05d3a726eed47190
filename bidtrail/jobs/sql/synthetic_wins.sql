SELECT * REPLACE (
    hammer_price AS amount, winning_bid_id AS entered_bid_id, winner_id AS user_id, NULL::VARCHAR AS bid_type,
    false AS has_entered_match, 'synthetic' AS match_type, 'win' AS winning_sign,
    max(bid.bidder_source) OVER lot AS bidder_source
)
FROM reduce_wins bid
WINDOW lot AS (PARTITION BY house_id, lot_id)
QUALIFY bool_and(bid.winning_sign = 'not_win' AND bid.amount < hammer_price) OVER lot
    AND row_number() OVER (lot ORDER BY bid.amount DESC, category_name NULLS FIRST) = 1
