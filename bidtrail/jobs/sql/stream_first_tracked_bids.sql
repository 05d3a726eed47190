SELECT DISTINCT ON (house_id, lot_id, amount) house_id, lot_id, amount, event_ts, session_id, traffic_source,
       count(*) OVER (PARTITION BY house_id, lot_id, amount) AS deliveries
FROM self_contained_bids
ORDER BY event_ts, session_id NULLS FIRST, traffic_source NULLS FIRST
