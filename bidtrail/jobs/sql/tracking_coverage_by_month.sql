SELECT house_id, strftime(end_ts, '%Y-%m') AS sale_month, count(*) AS recorded_bids,
       count(match_type) AS matched_bids, count(*) FILTER (match_type = 'strict') AS strict_bids,
       count(match_type) / count(*) AS coverage
FROM extract_entered_bids
LEFT JOIN match_tracked_bids USING (house_id, entered_bid_id)
GROUP BY ALL
