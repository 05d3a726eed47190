WITH activity AS (
    SELECT house_id, user_id, entered_bid_id, lot_id, bid_ts FROM entered_bids
    UNION ALL BY NAME
    SELECT house_id, winner_id AS user_id, amount AS paid FROM lot_wins WHERE amount IS NOT NULL
)
SELECT house_id, user_id, count(entered_bid_id) AS bids, count(DISTINCT lot_id) AS lots,
       count(DISTINCT bid_ts::DATE) AS active_days, min(bid_ts) AS first_bid_ts, max(bid_ts) AS last_bid_ts,
       count(paid) AS won_lots, coalesce(sum(paid), 0)::DECIMAL(38, 4) AS won_value
FROM activity
WHERE user_id IS NOT NULL
GROUP BY ALL
