SELECT house_id, event_ts::DATE AS event_date, coalesce(traffic_source, 'uncertain') AS user_source,
       count(DISTINCT (session_id, event_ts)) AS registrations
FROM resolved_logs
WHERE event_category = 'registration' AND event_action = 'completed'
  AND event_ts IS NOT NULL AND session_id IS NOT NULL AND house_id IS NOT NULL
GROUP BY ALL
