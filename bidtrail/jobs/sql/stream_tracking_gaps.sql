SELECT house_id, event_ts AS gap_start_ts, lead(event_ts) OVER (PARTITION BY house_id ORDER BY event_ts) AS gap_end_ts,
       (epoch_us(gap_end_ts) - epoch_us(gap_start_ts)) // 3600000000 AS gap_hours
FROM resolved_logs
WHERE log_name = 'events' AND house_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY gap_end_ts > gap_start_ts + INTERVAL 24 HOURS
