SELECT CASE WHEN house_id IS NULL OR event_ts IS NULL THEN 'rejected'
            WHEN event_category = 'bid' AND coalesce(trim(event_value, ' '), '') = '' THEN 'rejected'
            ELSE event_category END AS route,
       house_id, strftime(event_ts, '%Y-%m') AS event_month, count(*) AS row_count
FROM resolved_logs
WHERE (event_category = 'bid' AND event_action = 'placed')
   OR (event_category = 'registration' AND event_action = 'completed')
GROUP BY ALL
