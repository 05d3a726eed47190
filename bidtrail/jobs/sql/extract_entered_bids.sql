SELECT house_id, auction_id, sale.end_ts, lot_id, entered_bid_id, user_id, amount, bid_ts, bid_type
FROM entered_bids
JOIN inventory USING (house_id, lot_id)
JOIN auctions sale USING (house_id, auction_id)
WHERE year(sale.end_ts) = 2025 AND bid_ts IS NOT NULL
