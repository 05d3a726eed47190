SELECT house_id, lot_id, url, event_label, amount, currency, traffic_source, session_id, event_ts
FROM kept_bid_events
