WITH lot_clicks AS (
    SELECT house_id, event_ts, regexp_extract(split_part(url, '?', 1), '[0-9]*$') AS digits,
           CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END AS lot_id
    FROM resolved_logs
    WHERE log_name = 'clicks'
), lot_bids AS (
    SELECT house_id, lot_id, count(*) AS entered FROM extract_entered_bids GROUP BY ALL
)
SELECT house_id, lot_id, sale_month, hammer_price, count(event_ts) AS clicks,
       count(*) FILTER (event_ts < end_ts) AS clicks_before_end, coalesce(max(entered), 0) AS bids
FROM extract_auction_lots
LEFT JOIN lot_clicks USING (house_id, lot_id)
LEFT JOIN lot_bids USING (house_id, lot_id)
GROUP BY ALL
