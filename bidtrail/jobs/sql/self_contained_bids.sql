-- The bids that a stream can place at once: those with an amount and a lot in their own url.
FROM kept_bid_events WHERE own_lot IS NOT NULL AND amount IS NOT NULL
