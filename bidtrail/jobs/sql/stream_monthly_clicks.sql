SELECT house_id, strftime(event_ts, '%Y-%m') AS click_month, count(*) AS clicks, max(event_ts) AS last_click_ts
FROM resolved_logs
WHERE log_name = 'clicks' AND year(event_ts) = 2025 AND house_id IS NOT NULL
GROUP BY ALL
