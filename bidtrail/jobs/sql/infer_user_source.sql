SELECT user_id,
       count(*) FILTER (traffic_source = 'focus') AS focus_bids,
       count(*) FILTER (traffic_source = 'other') AS other_bids,
       first(traffic_source ORDER BY event_ts, traffic_source) AS first_source,
       CASE sign(focus_bids - other_bids) WHEN 1 THEN 'focus' WHEN -1 THEN 'other' ELSE first_source END
           AS inferred_source
FROM identified_bids
WHERE user_id IS NOT NULL AND traffic_source IS NOT NULL
GROUP BY user_id
