SELECT DISTINCT house_id, entered_bid_id, event_ts, session_id, traffic_source, lot_id, user_id, amount
FROM self_contained_bids
JOIN entered_bids USING (house_id, lot_id, amount)
WHERE abs(epoch(date_trunc('second', event_ts)) - epoch(date_trunc('second', bid_ts))) <= 1
