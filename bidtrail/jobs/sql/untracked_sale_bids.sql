SELECT house_id, lot_id, amount, currency, entered_bid_id, user_id, match_type, is_client, traffic_source,
       session_id, event_ts
FROM untracked_lot_bids
