WITH ruled AS (
    SELECT *, bool_or(entered_bid_id = winning_bid_id) OVER (PARTITION BY house_id, lot_id) AS by_id
    FROM attributed_bids
    WHERE hammer_price IS NOT NULL
)
SELECT * EXCLUDE (by_id),
       if(if(by_id, entered_bid_id = winning_bid_id, amount >= hammer_price), 'win', 'not_win') AS winning_sign,
       if(by_id, 'bid_id', 'amount') AS win_rule
FROM ruled
