SELECT 'extract_auction_lots' AS table_name, count(*) AS row_count FROM extract_auction_lots
UNION ALL SELECT 'extract_entered_bids', count(*) FROM extract_entered_bids
UNION ALL SELECT 'extract_archive_listings', count(*) FROM extract_archive_listings
UNION ALL SELECT 'extract_live_listings', count(*) FROM extract_live_listings
UNION ALL SELECT 'extract_registrations', count(*) FROM extract_registrations
UNION ALL SELECT 'monthly_clicks', count(*) FROM monthly_clicks
UNION ALL SELECT 'correct_bid_currency', count(*) FROM correct_bid_currency
UNION ALL SELECT 'combine_listings', count(*) FROM combine_listings
UNION ALL SELECT 'clean_tracked_bids', count(*) FROM clean_tracked_bids
UNION ALL SELECT 'lots_with_tracked_bids', count(*) FROM lots_with_tracked_bids
UNION ALL SELECT 'attributed_bids', count(*) FROM attributed_bids
UNION ALL SELECT 'winning_bids', count(*) FROM winning_bids
UNION ALL SELECT 'lot_price_tiers', count(*) FROM lot_price_tiers
UNION ALL SELECT 'bids_with_price_tier', count(*) FROM bids_with_price_tier
UNION ALL SELECT 'winning_bids_with_price_tier', count(*) FROM winning_bids_with_price_tier
UNION ALL SELECT 'lot_focus_increment', count(*) FROM lot_focus_increment
UNION ALL SELECT 'funnel_stats', count(*) FROM funnel_stats
UNION ALL SELECT 'funnel_long', count(*) FROM funnel_long
UNION ALL SELECT 'funnel_report', count(*) FROM funnel_report
UNION ALL SELECT 'fee_report', count(*) FROM fee_report
