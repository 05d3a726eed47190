SELECT house_id, lot_id, amount, event_ts, session_id, traffic_source, match_type, entered_bid_id, user_id,
       bid_type, gap_seconds
FROM matched_lot_bids
