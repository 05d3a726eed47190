SELECT bid.*, house_name, is_client,
       (SELECT max(category_name) FROM combine_listings listing
        WHERE listing.house_id = bid.house_id AND lot_ref = bid.lot_id::VARCHAR) AS category_name
FROM merge_late_tracked_bids bid
JOIN load_houses USING (house_id)
