SELECT house_id, lot_id, bid.house_name, user_id, bidder_source, hammer_price, hammer_price_eur, end_ts,
       sale_month, category_name, session_id, traffic_source, currency,
       price_tier, tier_order, tier_range, max_bid_price, p50_threshold, p80_threshold
FROM attributed_bids bid
JOIN lot_price_tiers USING (house_id, lot_id)
