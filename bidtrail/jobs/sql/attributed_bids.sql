SELECT bid.* EXCLUDE (lot_end_ts, entered_bid_id, user_id, bid_type, match_type)
             REPLACE (listing.category_name AS category_name),
       round(hammer_price::DECIMAL(24, 2) * euro_rate, 4)::DECIMAL(24, 4) AS hammer_price_eur,
       entered_bid_id, bid.user_id, bid_type, match_type IN ('strict', 'relaxed') AS has_entered_match,
       match_type, if(first_source = 'focus', 'focus', traffic_source) AS bidder_source
FROM filled_bids bid
LEFT JOIN user_lot_first_source USING (lot_id, user_id)
LEFT JOIN load_currency_rates USING (currency)
LEFT JOIN combine_listings listing ON listing.house_id = bid.house_id AND lot_ref = bid.lot_id::VARCHAR
