SELECT * REPLACE (CASE house_id WHEN 103 THEN 'DKK' WHEN 106 THEN 'EUR' ELSE currency END AS currency)
FROM extract_tracked_bids
