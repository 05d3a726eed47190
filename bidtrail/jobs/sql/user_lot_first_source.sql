SELECT lot_id, user_id,
       first(traffic_source ORDER BY event_ts NULLS FIRST, traffic_source) AS first_source,
       first(event_ts ORDER BY event_ts NULLS FIRST) AS first_ts,
       count(*) AS bid_rows,
       if(first_source = 'focus', count(*) - count(*) FILTER (traffic_source = 'focus'), 0) AS recredited_rows
FROM filled_bids
WHERE user_id IS NOT NULL
GROUP BY lot_id, user_id
