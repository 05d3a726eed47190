SELECT house_id, lot_id, max(amount) AS high_amount,
       first(traffic_source ORDER BY amount DESC, event_ts, traffic_source NULLS FIRST) AS leading_source,
       min(event_ts) FILTER (traffic_source = 'focus') AS first_focus_ts,
       max(amount) FILTER (traffic_source = 'focus') AS focus_high_amount, max(event_ts) AS last_bid_ts
FROM self_contained_bids
GROUP BY ALL
