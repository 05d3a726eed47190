SELECT DISTINCT ON (house_id, lot_id, amount) * EXCLUDE (event_label)
FROM correct_bid_currency
ORDER BY event_ts, session_id NULLS FIRST, traffic_source NULLS FIRST, currency NULLS FIRST, url NULLS FIRST
