-- Tracked bids with all their lot's columns and the entered bid that fits best.
WITH pairs AS (
    SELECT tracked.*, entered_bid_id, user_id, bid_type,
           abs(epoch(date_trunc('second', event_ts)) - epoch(date_trunc('second', bid_ts)))::BIGINT AS gap_seconds
    FROM lots_with_tracked_bids tracked
    LEFT JOIN extract_entered_bids USING (house_id, lot_id, amount)
    WHERE url IS NOT NULL
)
SELECT DISTINCT ON (house_id, lot_id, amount) *,
       CASE WHEN gap_seconds <= 1 THEN 'strict' WHEN gap_seconds > 1 THEN 'relaxed' ELSE 'unmatched' END
           AS match_type
FROM pairs
ORDER BY if(gap_seconds <= 1, 0, gap_seconds), entered_bid_id::VARCHAR
