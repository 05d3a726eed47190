SELECT house_id, lot_id, user_id, bidder_source, hammer_price, hammer_price_eur, end_ts, sale_month,
       category_name, session_id, traffic_source, winning_sign, amount, initial_price, initial_price_eur,
       price_tier, tier_order, tier_range, max_bid_price, p50_threshold, p80_threshold
FROM winning_bids
JOIN lot_price_tiers USING (house_id, lot_id)
