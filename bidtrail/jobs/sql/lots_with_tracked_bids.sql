SELECT lot.*, house.house_name, bid.is_client, url, category_name, amount, currency, traffic_source,
       session_id, event_ts
FROM extract_auction_lots lot
LEFT JOIN clean_tracked_bids bid USING (house_id, lot_id)
LEFT JOIN load_houses house USING (house_id)
WHERE session_id IS NOT NULL OR hammer_price IS NOT NULL
