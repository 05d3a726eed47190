-- Identified bids, an unknown source replaced by the user's inferred one.
SELECT bid.* REPLACE (coalesce(traffic_source, inferred_source) AS traffic_source)
FROM identified_bids bid
LEFT JOIN infer_user_source USING (user_id)
