SELECT log_name, program_id, house_id, count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM resolved_logs
GROUP BY ALL
