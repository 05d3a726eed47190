SELECT program_id, dropped_for AS outcome, count(*) AS events, 0::BIGINT AS unreadable_amounts
FROM bid_events
WHERE dropped_for IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT program_id,
       CASE WHEN own_lot IS NOT NULL THEN 'own_lot' WHEN lot_id IS NOT NULL THEN 'filled_lot' ELSE 'no_lot' END,
       count(*), count(*) - count(amount)
FROM kept_bid_events
GROUP BY ALL
