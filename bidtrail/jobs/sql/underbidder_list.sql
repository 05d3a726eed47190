SELECT house_id, user_id, count(DISTINCT lot_id) AS lots,
       count(DISTINCT lot_id) FILTER (bidder_source = 'focus') AS focus_lots,
       max(amount) AS highest_amount, max(event_ts) AS last_bid_ts
FROM reported_bids
ANTI JOIN reported_wins USING (house_id, user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
