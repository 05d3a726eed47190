SELECT house_id, traffic_source, session_id, event_ts
FROM resolved_logs
WHERE event_category = 'registration' AND event_action = 'completed'
  AND year(event_ts) = 2025 AND house_id IS NOT NULL
