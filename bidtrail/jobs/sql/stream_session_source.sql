SELECT session_id,
       count(*) FILTER (traffic_source = 'focus') AS focus_events,
       count(*) FILTER (traffic_source = 'other') AS other_events,
       first(traffic_source ORDER BY event_ts, traffic_source) AS first_source,
       CASE sign(focus_events - other_events) WHEN 1 THEN 'focus' WHEN -1 THEN 'other' ELSE first_source END
           AS inferred_source
FROM tracking_events
WHERE session_id IS NOT NULL AND traffic_source IS NOT NULL AND event_ts IS NOT NULL
GROUP BY session_id
