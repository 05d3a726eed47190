-- Every placed-bid event with what can be read from it alone, and the reason if it is dropped.
SELECT *,
       regexp_extract(split_part(url, '?', 1), '[0-9]*$') AS digits,
       CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS own_lot,
       CASE WHEN regexp_full_match(trim(event_value, ' '), '[0-9]{1,12}(\.[0-9]{1,2})?')
            THEN trim(event_value, ' ')::DECIMAL(14, 2) END AS amount,
       CASE WHEN event_ts IS NULL THEN 'no_time'
            WHEN event_ts < '2024-12-01' OR event_ts >= '2026-01-01' THEN 'out_of_period'
            WHEN event_value IS NULL OR trim(event_value, ' ') = '' THEN 'blank_value'
            WHEN house_id IS NULL THEN 'unknown_house' END AS dropped_for
FROM resolved_logs
WHERE event_category = 'bid' AND event_action = 'placed'
