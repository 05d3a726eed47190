-- The bid events that are not dropped, each with its own lot or that of its label.
SELECT *, coalesce(own_lot, min(own_lot) OVER (PARTITION BY house_id, event_label)) AS lot_id
FROM bid_events
WHERE dropped_for IS NULL
