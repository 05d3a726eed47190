WITH faults (house_id, check_name) AS (
    SELECT house_id, 'auction_without_end' FROM auctions WHERE end_ts IS NULL
    UNION ALL
    SELECT house_id, 'lot_without_auction' FROM inventory ANTI JOIN auctions USING (house_id, auction_id)
    UNION ALL
    SELECT house_id, 'lot_unknown_category' FROM inventory ANTI JOIN categories USING (category_id)
    WHERE category_id IS NOT NULL
    UNION ALL
    SELECT house_id, 'bid_without_lot' FROM entered_bids ANTI JOIN inventory USING (house_id, lot_id)
    UNION ALL
    SELECT house_id, 'bid_without_time' FROM entered_bids WHERE bid_ts IS NULL
    UNION ALL
    SELECT house_id, 'win_without_lot' FROM lot_wins ANTI JOIN inventory USING (house_id, lot_id)
    UNION ALL
    SELECT house_id, 'win_without_amount' FROM lot_wins WHERE amount IS NULL
    UNION ALL
    SELECT house_id, 'win_unknown_bid' FROM lot_wins
    ANTI JOIN (SELECT house_id, lot_id, entered_bid_id AS bid_id FROM entered_bids) USING (house_id, lot_id, bid_id)
    WHERE bid_id IS NOT NULL
)
SELECT house_id, check_name, count(*) AS bad_rows FROM faults GROUP BY ALL
